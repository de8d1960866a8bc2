"""Wordings by which files name their licence, and full licence texts, by SPDX identifier."""

from __future__ import annotations

from pathlib import Path

#: Names of each licence in running text.  A GNU licence without a version allows every version.
NAMES = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License 2.0"),
    "GPL-1.0-or-later": ("GNU General Public License", "GNU GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "GNU LGPL"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-style license", "BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "CC0-1.0": ("CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
_BY_NAME = ("{}", "Licensed under the {}.", "This work is licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.")
_BY_IDENTIFIER = ("SPDX-License-Identifier: {}", "License: {}", "Licensed under {}.")

_GNU = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        "Free Software Foundation; either version {version} of the License, or (at your option) any later version. This {what} is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
        "or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the GNU {name} "
        "along with this {what}. If not, see <https://www.gnu.org/licenses/>.")
#: Notices that their licences recommend for the head of source files.
HEADERS = (
    ("GPL-2.0", _GNU.format(what="program", name="General Public License", version="2")),
    ("GPL-3.0", _GNU.format(what="program", name="General Public License", version="3")),
    ("LGPL-2.1", _GNU.format(what="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU.format(what="library", name="Lesser General Public License", version="3")),
    ("AGPL-3.0", _GNU.format(what="program", name="Affero General Public License", version="3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                   "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
)


def _identifiers(name: str) -> tuple[str, ...]:
    """The identifier, and for GNU licences the forms that tell whether later versions are allowed."""
    return (name, f"{name}-only", f"{name}-or-later") if "GPL-" in name and not name.endswith("later") else (name,)


def _affero(gpl: str) -> str:
    """The Affero licence: the GNU General Public License 3 under its own name, with its own section 13."""
    start, end = gpl.index("  13. Use with"), gpl.index("  14. Revised Versions")
    section = ("  13. Remote Network Interaction; Use with the GNU General Public License.\n\n  Notwithstanding any other provision of this "
               "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
               "through a computer network an opportunity to receive the Corresponding Source of your version.\n\n")
    rename = lambda part: part.replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC").replace("General Public", "Affero General Public")
    return rename(gpl[:start]) + section + rename(gpl[end:])


def templates() -> list[tuple[str, str]]:
    """All known wordings and texts: licence, text."""
    named = [(name, form.format(own)) for name, names in NAMES.items() for own in names for form in _BY_NAME]
    identified = [(name, form.format(own)) for name in NAMES for own in _identifiers(name) for form in _BY_IDENTIFIER]
    texts = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return [*named, *identified, *HEADERS, *texts.items(), ("AGPL-3.0", _affero(texts["GPL-3.0"]))]
