"""Templates for matching common licence notices.

The syntax is a short form of the SPDX licence template markup. ``[words]`` is an optional region
and may be nested. A replaceable region is either a list of alternatives, such as ``{this|that}``,
or a placeholder, such as ``<name:6>`` for a name of one to six words. All other words are required.
Matching ignores case and punctuation.
"""

from dataclasses import dataclass

# Words that indicate a restriction rather than a name, so placeholders never match them.
RESTRICTING_WORDS = (
    "except",
    "non",
    "noncommercial",
    "not",
    "only",
    "prohibited",
    "unless",
)


@dataclass(frozen=True)
class Template:
    """Assigns ``label`` to text matching ``wording``, unless a word in ``not_before`` follows."""

    label: str
    wording: str
    not_before: str = ""


_GNU_NOTICE = (
    "is free software: you can redistribute it [and/or modify it] under the terms of "
    "[version {2|2.1|3} of] the GNU"
)

_BSD_OPENING = (
    "Redistribution and use [of this software] in source and binary forms, with or without "
    "modification, are permitted provided that the following conditions are met: "
    "[<bullet:1>] Redistributions of [the] source code must retain the [above] copyright notice, "
    "this list of conditions and the following disclaimer. "
    "[<bullet:1>] Redistributions in binary form must reproduce the [above] copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. "
)
_BSD_ADVERTISING = (
    "[<bullet:1>] All advertising materials mentioning features or use of this software must "
    "display the following {acknowledgement|acknowledgment}: This product includes software "
    "developed by <organisation:16>. "
)
_BSD_ENDORSEMENTS = tuple(
    f"[<bullet:1>] {names} be used to endorse or promote products derived from this software "
    "without specific prior written permission. "
    for names in (
        "Neither <holder:20> nor <contributors:16> may",
        "The {name|names} of <holder:20> may not",
    )
)
_BSD_DISCLAIMER = (
    'This software is provided [by <holder:20>] "as is" and any {express|expressed} or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and "
    "fitness for a particular purpose are disclaimed. In no event shall <holder:20> be liable for "
    "any direct, indirect, incidental, special, exemplary, or consequential damages (including, "
    "but not limited to, procurement of substitute goods or services; loss of use, data, or "
    "profits; or business interruption) however caused and on any theory of liability, whether in "
    "contract, strict liability, or tort (including negligence or otherwise) arising in any way "
    "out of the use of this software, even if advised of the possibility of such damage."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and [or] distribute this software [and its documentation] "
    "for any purpose with or without fee is hereby granted "
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies. "
_ISC_DISCLAIMER = (
    'The software is provided "as is" and <holder:12> {disclaims|disclaim} all warranties with '
    "regard to this software including all implied warranties of merchantability and fitness. In "
    "no event shall <holder:12> be liable for any special, direct, indirect, or consequential "
    "damages or any damages whatsoever resulting from loss of use, data or profits, whether in an "
    "action of contract, negligence or other tortious action, arising out of or in connection with "
    "the use or performance of this software."
)
_WORK = "{software|materials|work}"
_WORK_IS = "{software is|materials are|work is}"
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    f'{{software|work}} [and [or] associated documentation files] [(the "{_WORK}")], to deal in '
    f"the {_WORK} without restriction, including without limitation the rights to use, copy, "
    f"modify, merge, publish, distribute, sublicense, and/or sell copies of the {_WORK}, and to "
    f"permit persons to whom the {_WORK_IS} furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice [(including the next "
    f"paragraph)] shall be included in all copies or substantial portions of the {_WORK}. "
    f'The {_WORK_IS} provided "as is", without warranty of any kind, express or implied, including '
    "but not limited to the warranties of merchantability, fitness for a particular purpose and "
    "{noninfringement|non-infringement}. In no event shall <holders:12> be liable for any claim, "
    "damages or other liability, whether in an action of contract, tort or otherwise, arising "
    f"from, out of or in connection with the {_WORK} or the use or other dealings in the {_WORK}."
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. "
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
    "either in source code form or as a compiled binary, for any purpose, commercial or "
    "non-commercial, and by any means. "
    "In jurisdictions that recognize copyright laws, the author or authors of this software "
    "dedicate any and all copyright interest in the software to the public domain. We make this "
    "dedication for the benefit of the public at large and to the detriment of our heirs and "
    "successors. We intend this dedication to be an overt act of relinquishment in perpetuity of "
    "all present and future rights to this software under copyright law. "
    'The software is provided "as is", without warranty of any kind, express or implied, including '
    "but not limited to the warranties of merchantability, fitness for a particular purpose and "
    "{noninfringement|non-infringement}. "
    "In no event shall the authors be liable for any claim, damages or other liability, "
    "whether in an action of contract, tort or otherwise, arising from, out of or in connection "
    "with the software or the use or other dealings in the software. "
    "[For more information, please refer to [http|https] unlicense.org]"
)

_LICENSE = "{License|Licence}"
_BSD_VARIANT = (
    "[new|modified|revised|simplified|original|{2|3|4|two|three|four}-clause]"
)
_GPL = (
    f"under the [terms of the] GNU General Public {_LICENSE} [(GPL)] "
    "[as published by the Free Software Foundation], [either] version"
)

# Creative Commons terms keyed by abbreviation, and the licences that combine them.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "{NonCommercial|Non-Commercial}",
    "nd": "{NoDerivatives|NoDerivs|No Derivatives|No Derivative Works}",
    "sa": "{ShareAlike|Share Alike}",
}
_CC_LICENSES = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
_CC_VERSION = "{1.0|2.0|2.5|3.0|4.0} [International|Unported|Generic]"

# Labels that are also SPDX identifiers, and suffixes that would form a different identifier.
_SPDX_LABELS = (
    "0bsd agpl-3.0 apache-2.0 bsd-2-clause bsd-3-clause bsd-4-clause gpl-2.0 gpl-3.0 isc lgpl-2.1 "
    "lgpl-3.0 mit mpl-2.0 unlicense"
).split()
_SPDX_VARIANTS = "0 advertising attribution clear cmu modern no open patent uc views"


def _build_cc_templates(terms: str) -> list[Template]:
    """Build templates for the abbreviated and full names of a Creative Commons licence.

    A version or the word "licence" must follow the terms, so that a shorter licence name never
    matches the prefix of a longer one.
    """
    full_name = " ".join(_CC_TERMS[term] for term in terms.split("-"))
    prefix = "Creative Commons" if terms == "by" else "[Creative Commons]"
    patterns = [
        f"[under [the]] CC {terms} {{{_CC_VERSION}|{_LICENSE}}}",
        f"{prefix} {full_name} {{{_CC_VERSION} [[Public] {_LICENSE}]|{_LICENSE}}}",
    ]
    return [Template(f"cc-{terms}", pattern) for pattern in patterns]


# Standard notices, plus the complete text of licences that are usually quoted in full.
TEMPLATES = (
    Template("0bsd", _ISC_GRANT + _ISC_DISCLAIMER),
    Template("agpl", f"{_GNU_NOTICE} Affero General Public License"),
    Template(
        "apache-2.0",
        "under the [terms of the] Apache [Software] License, [Version] 2.0",
    ),
    Template(
        "bsd", f"under the [terms of the] {_BSD_VARIANT} BSD {_BSD_VARIANT} {_LICENSE}"
    ),
    Template("bsd-2-clause", _BSD_OPENING + _BSD_DISCLAIMER),
    *(
        Template(label, _BSD_OPENING + advertising + endorsement + _BSD_DISCLAIMER)
        for label, advertising in (
            ("bsd-3-clause", ""),
            ("bsd-4-clause", _BSD_ADVERTISING),
        )
        for endorsement in _BSD_ENDORSEMENTS
    ),
    *(template for terms in _CC_LICENSES for template in _build_cc_templates(terms)),
    Template("cc0-1.0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
    Template("gpl", f"{_GNU_NOTICE} General Public License"),
    Template("gpl-2.0", f"{_GPL} 2"),
    Template("gpl-3.0", f"{_GPL} 3"),
    Template("isc", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    Template("lgpl", f"{_GNU_NOTICE} Lesser General Public License"),
    Template("mit", "under the [terms of the] MIT License"),
    Template("mit", _MIT),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, {v.|version} 2.0",
    ),
    Template("reserved", "Copyright <years and holder:12> All rights reserved"),
    Template("unlicense", _UNLICENSE),
    *(
        Template(
            label,
            "SPDX-License-Identifier: [<other:4> {or|and}] " + label,
            _SPDX_VARIANTS,
        )
        for label in _SPDX_LABELS
    ),
)
