"""Short notices of common licences, one per paragraph, their names, and sentences that only sound like them."""

NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "you may not use this file except in compliance with the License.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0"],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC"],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "SPDX-License-Identifier: Unlicense"],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0"],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "SPDX-License-Identifier: EPL-2.0"],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
        "SPDX-License-Identifier: Zlib"],
    "boost": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software",
        "SPDX-License-Identifier: BSL-1.0"],
    # Notices of licences that this list does not name; NNN stands for any name.
    "unknown": [
        "Licensed under the NNN License, edition 2.",
        "Licensed under the NNN License.",
        "Released under the NNN License.",
        "This file is licensed under the terms in the file LICENSE.",
        "This work is licensed under its own license.",
        "Licensed under NNN 2.0 or NNN.", "Licensed under either of NNN or NNN at your option.",
        "Dual licensed under the NNN and NNN licenses.", "Available under the NNN Public License.",
        "This software is licensed under the NNN Public Licence 1.2.", "This software is distributed under the NNN License.",
        "This program is available under the terms of the NNN License.", "This program is distributed under the terms of the NNN Software License.",
        "This library is made available under the NNN License, Version 1.1.", "Distributed under the terms of the NNN Public License v2.",
        "Published under the NNN Open License.", "The code is licensed under the NNN license.", "The data is released under the NNN license.",
        "This module is free software, and you may redistribute it and/or modify it under the same terms as the language itself.",
        "Use of this source code is governed by a license that can be found in the LICENSE file.",
        "See the file LICENSE for the license terms.", "License: NNN", "License: NNN 2.0",
        "Licence: NNN", "This work is covered by the NNN licence.", "Licensed under NNN.", "licensed under NNN or NNN", "Licensed under the NNN.",
        "This package is licensed under the NNN.", "This document is licensed under NNN 3.", "This program is licensed under the terms of the NNN."],
}

_BY = r"\b(?:(?:cc|creative commons) (?:by|attribution)|creativecommons org licenses by)"
_SA, _NC, _ND = " share ?alike| sa\\b", " non ?commercial| nc\\b", " no ?deriv[a-z]*| nd\\b"

# Patterns of the names, over lower-case words with single spaces between them.
NAMES = {
    "apache-2.0": r"\bapache (?:software )?licen[cs]e(?! (?:version )?v?1)|\bapache (?:version )?v?2",
    "mit": r"\bmit(?: x11| expat)? licen[cs]e|\b(?:under|or|and|identifier|licen[cs]e)(?: the)? mit\b|\bmit or\b",
    "gpl": r"(?<!lesser )(?<!library )(?<!affero )\bgeneral public licen[cs]e|\bgpl",
    "bsd": r"\b0?bsd\b",
    "mpl-2.0": r"\bmozilla public licen[cs]e(?! (?:version |v )?1)|\bmpl(?! (?:version |v )?1)\b",
    "cc-by": f"{_BY}(?!{_SA}|{_NC}|{_ND})",
    "cc-by-sa": f"{_BY}(?:{_SA})",
    "cc-by-nc": f"{_BY}(?:{_NC})(?!{_SA}|{_ND})",
    "cc-by-nd": f"{_BY}(?:{_ND})",
    "cc-by-nc-sa": f"{_BY}(?:{_NC})(?:{_SA})",
    "cc-by-nc-nd": f"{_BY}(?:{_NC})(?:{_ND})",
    "lgpl": r"\b(?:lesser|library) general public licen[cs]e|\blgpl",
    "agpl": r"\baffero general public licen[cs]e|\bagpl",
    "isc": r"\bisc\b",
    "unlicense": r"\bunlicense\b",
    "cc0": r"\bcc0\b|\bcreative commons zero\b|\bpublicdomain zero\b",
    "epl": r"\beclipse public licen[cs]e|\bepl\b",
    "zlib": r"\bzlib\b",
    "boost": r"\bboost software licen[cs]e|\bbsl 1\b",
}

# Paragraphs without a licence notice that share words with one.
OTHER = [
    "You need a driving license to rent a car.", "The council granted the pub a new license last week.",
    "Permission to enter was granted by the guard.", "The general public may visit the work of the artist free of charge.",
    "This version of the file is a copy of the first.", "The terms of the treaty were released under pressure.",
    "The foundation published a list of conditions for the source of the river.", "He was released from MIT with a degree.",
    "The source code form was subject to review.", "An international work of creative people in common rooms.",
    "All rights reserved.", "Copyright 2020 by the authors.", "You can rent a car without a license.", "The general public may copy the notice.",
    "The software is provided as is, without warranty of any kind, express or implied.", "Her license was revoked after the accident.",
    "The museum is open to the public under the direction of the foundation.", "Use this file to set the version of the library.",
    "He works under the terms of a new contract.", "The program is available in all following versions.", "Returns a copy of the source.",
    "The project was made by a free person for commercial purposes.", "Modify the list of files in the documentation.",
    "The library provides a form for each associated program.", "The conditions in the international markets were subject to change.",
    "Distributed software needs a binary identifier for each source file.", "The work was published in two editions and sold for a fee.",
    "The software was released in 1998 and is used by many people.", "She studied apache history and public law.", "The software was distributed to any person on this program.",
]
