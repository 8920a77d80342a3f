"""Texts of common public licenses and the short notices that stand for them."""

LICENSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details.""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "MIT notice": "Released under the MIT License",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

_BSD = LICENSES["BSD-2-Clause"]
_GPL = LICENSES["GPL-3.0"]
LICENSES |= {
    "BSD-3-Clause": f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.""",
    "GPL-2.0": _GPL.replace("version 3", "version 2"),
    "LGPL-2.1": _GPL.replace("program", "library").replace("General", "Lesser General").replace("version 3", "version 2.1"),
    "LGPL-3.0": _GPL.replace("General", "Lesser General"),
    "AGPL-3.0": _GPL.replace("General", "Affero General"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.""",
    "Apache notice": "Released under the Apache License",
    "BSD notice": "Released under the BSD License",
    "ISC notice": "Released under the ISC License",
    "MPL-2.0 notice": "Licensed under the Mozilla Public License 2.0",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-2.1 notice": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0 notice": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0 notice": "Licensed under the GNU Affero General Public License, version 3",
    "CC-BY-4.0 short notice": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0 long notice": LICENSES["CC-BY-4.0 notice"].replace("Attribution", "Attribution-NonCommercial"),
}
for _terms, _words in (("SA", "ShareAlike"), ("ND", "NoDerivatives"), ("NC-SA", "NonCommercial-ShareAlike"), ("NC-ND", "NonCommercial-NoDerivatives")):
    LICENSES[f"CC-BY-{_terms}-4.0 notice"] = f"Licensed under CC BY-{_terms} 4.0"
    LICENSES[f"CC-BY-{_terms}-4.0 long notice"] = LICENSES["CC-BY-4.0 notice"].replace("Attribution", f"Attribution-{_words}")

# Words by which short notices of different licenses differ.
TELLING = """mit apache bsd isc gnu gpl lgpl agpl lesser library affero mozilla mpl eclipse nc sa nd noncommercial commercial
sharealike alike noderivatives noderivs derivatives derivs 0 1 2 3 4 5"""
