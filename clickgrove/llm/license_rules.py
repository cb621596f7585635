"""License detection rules, in priority order.

Each pattern is a regular expression over normalized text: lowercase words separated by single spaces, with no
punctuation. For example, "Apache-2.0" becomes ``apache 2 0``. ``@`` marks the pattern's keyword, a whole word that
must be present for the pattern to be evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

# Maximum number of words a pattern may span on each side of its keyword.
CONTEXT_RADIUS = 24


@dataclass(frozen=True)
class Rule:
    """A license detection rule. Without a ``label``, it reports no license and only suppresses matches it contains."""

    label: str | None
    pattern: str
    confidence: float

    @property
    def keyword(self) -> str:
        keywords = re.findall(r"@([^\W_]+)", self.pattern)
        if len(keywords) != 1:
            raise ValueError(
                f"The pattern {self.pattern!r} must mark exactly one keyword."
            )
        return keywords[0]


_LICENSE = "licen[sc]e"
_VERSION = "(?:version |v ?)?"
_GRANTED = "(?:licen[sc]ed|released|distributed|available|provided|published|covered) (?:under|by)(?: the terms of)?"
_DENIED = f"(?:not|never|no longer) {_GRANTED}"
_OR_LATER = "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"

# The three most common license names, without versions or qualifiers.
PLAIN_NAMES = {
    "mit": ["@mit license"],
    "apache": ["@apache license"],
    "gpl": ["@general public license"],
}

# False positives: phrases that resemble a license statement but do not grant a license.
_SUPPRESSION_PATTERNS = {
    None: [
        f"{_DENIED} (?:the |an? )?@mit(?: {_LICENSE})?",
        rf"{_DENIED} (?:the |an? )?@apache(?: {_LICENSE})?(?: {_VERSION}\d \d)?",
        rf"{_DENIED} (?:the |an? )?(?:gnu )?@gpl(?: {_VERSION}\d(?: 0)?)?",
        rf"{_DENIED} (?:the |an? )?(?:gnu )?@general public {_LICENSE}(?: {_VERSION}\d(?: 0)?)?",
        f"{_DENIED} (?:the |an? )?@bsd(?: {_LICENSE})?",
        f"{_DENIED} (?:the |an? )?@creative commons(?: {_LICENSE})?",
        "(?:not|never|no longer) (?:yet )?(?:in|released into|dedicated to) the public @domain",
        "(?:information|facts|evidence) (?:is|are) (?:already )?in the public @domain",
    ]
}

# Excerpts from license texts and standard license headers.
_TEXT_PATTERNS = {
    "mit-0": ["@mit no attribution"],
    "mit": [
        "permission is @hereby granted free of charge to any person obtaining a copy",
        "copyright notice and this permission notice shall be included in all copies or @substantial portions",
    ],
    "x11": [
        "except as contained in this notice the name of the x @consortium shall not be used"
    ],
    "json": ["the software shall be used for good not @evil"],
    "apache-2.0": [
        f"licensed to the @apache software foundation asf under one or more contributor {_LICENSE} agreements",
        f"@apache {_LICENSE} version 2 0 january 2004",
    ],
    "apache-1.1": [
        "this product includes software developed by the @apache software foundation"
    ],
    "bsd-4-clause": [
        "all @advertising materials mentioning features or use of this software must display"
    ],
    "bsd-3-clause": [
        "nor the names of (?:its|their) contributors may be used to @endorse or promote products"
    ],
    "bsd-3-clause-clear": [
        "no express or implied licenses to any party s @patent rights are granted by this license"
    ],
    "bsd": [
        "@redistribution and use in source and binary forms with or without modification are permitted"
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is @hereby granted provided that the above"
    ],
    "0bsd": [
        "distribute this software for any purpose with or without fee is @hereby granted the software"
    ],
    "zlib": ["the origin of this software must not be @misrepresented"],
    "bsl-1.0": [
        "permission is @hereby granted free of charge to any person or organization obtaining a copy"
    ],
    "ncsa": [
        "to deal with the software without @restriction including without limitation"
    ],
    "unlicense": [
        "this is free and @unencumbered software released into the public domain"
    ],
    "cc0-1.0": ["has @waived all copyright and related or neighbou?ring rights"],
    "mpl-2.0": [
        f"this source code form is subject to the terms of the @mozilla public {_LICENSE} v 2 0"
    ],
    "mpl-1.1": [
        f"the contents of this file are subject to the @mozilla public {_LICENSE} version 1 1"
    ],
    "gpl-3.0": [f"gnu @general public {_LICENSE} version 3 29 june 2007"],
    "gpl-2.0": [f"gnu @general public {_LICENSE} version 2 june 1991"],
    "lgpl-2.1": [f"gnu @lesser general public {_LICENSE} version 2 1 february 1999"],
    "agpl-3.0": [f"gnu @affero general public {_LICENSE} version 3 19 november 2007"],
    "gfdl": ["with no @invariant sections (?:with )?no front cover texts"],
    "ofl-1.1": ["neither the @font software nor any of its individual components"],
    "postgresql": [
        "for any purpose without fee and without a written agreement is @hereby granted"
    ],
    "openssl": ["this product includes software developed by the @openssl project"],
    "hpnd": [
        "this software and its documentation for any purpose and without fee is @hereby granted"
    ],
    "beerware": ["you think this stuff is worth it you can buy me a @beer"],
    "fsfap": [
        "with or without modification are permitted in any medium without @royalty"
    ],
    "fsful": ["the free software foundation gives @unlimited permission to copy"],
    "ms-pl": [
        "this license @governs use of the accompanying software if you use the software you accept"
    ],
    "commons-clause": [
        "the license does not @grant to you the right to sell the software"
    ],
    "proprietary": [
        "@unauthorized copying of this file via any medium is strictly prohibited"
    ],
}

# URLs where the licenses are published.
_URL_PATTERNS = {
    "mit": ["@opensource org licenses? mit(?: license)?", "@mit license org"],
    "apache-2.0": [
        "@apache org licenses license 2 0",
        "@opensource org licenses? apache 2 0",
    ],
    "bsd-2-clause": ["@opensource org licenses? bsd 2 clause"],
    "bsd-3-clause": ["@opensource org licenses? bsd 3 clause"],
    "isc": ["@opensource org licenses? isc"],
    "gpl": ["@gnu org (?:licenses|copyleft) gpl html"],
    "gpl-2.0": ["@gnu org licenses (?:old licenses )?gpl 2 0"],
    "gpl-3.0": ["@gnu org licenses gpl 3 0"],
    "lgpl": ["@gnu org (?:licenses lgpl|copyleft lesser) html"],
    "agpl-3.0": ["@gnu org licenses agpl(?: 3 0)?"],
    "gfdl": ["@gnu org (?:licenses|copyleft) fdl"],
    "mpl-2.0": ["@mozilla org (?:en us )?mpl 2 0"],
    "epl-1.0": ["@eclipse org legal epl v10"],
    "epl-2.0": ["@eclipse org legal epl (?:2 0|v20)"],
    "bsl-1.0": ["@boost org license 1 0 txt"],
    "unlicense": ["@unlicense org"],
    "wtfpl": ["@wtfpl net"],
    "ofl-1.1": ["scripts @sil org ofl"],
    "cc0-1.0": ["@creativecommons org publicdomain zero 1 0"],
    "public-domain": ["@creativecommons org publicdomain mark 1 0"],
    "odbl-1.0": ["@opendatacommons org licenses odbl(?: 1 0)?"],
    "odc-by-1.0": ["@opendatacommons org licenses by(?: 1 0)?"],
    "pddl-1.0": ["@opendatacommons org licenses pddl(?: 1 0)?"],
    "ogl-uk": ["@nationalarchives gov uk doc open government licence"],
}

# Names and identifiers of specific licenses.
_NAME_PATTERNS = {
    "apache-2.0": [
        f"@apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?",
        f"@apache {_VERSION}2 0(?: {_LICENSE})?",
        f"@apache2 {_LICENSE}",
    ],
    "apache-1.1": [f"@apache (?:software )?{_LICENSE} {_VERSION}1 1"],
    "mit": [
        f"{_GRANTED} (?:the |an? )?@mit(?: {_LICENSE})?",
        "license identifier @mit",
        f"@expat {_LICENSE}",
    ],
    "mit-0": ["license identifier @mit 0"],
    "x11": [f"@x11 {_LICENSE}"],
    "bsd-2-clause": [
        f"@bsd (?:2|two) clause(?: {_LICENSE})?",
        f"(?:2 clause|two clause|simplified) @bsd(?: {_LICENSE})?",
        f"@freebsd {_LICENSE}",
    ],
    "bsd-3-clause": [
        f"@bsd (?:3|three) clause(?: {_LICENSE})?",
        f"(?:3 clause|three clause|new|revised|modified) @bsd {_LICENSE}",
    ],
    "bsd-3-clause-clear": ["@bsd 3 clause clear", f"clear @bsd {_LICENSE}"],
    "bsd-4-clause": [
        f"@bsd (?:4|four) clause(?: {_LICENSE})?",
        f"(?:4 clause|original) @bsd {_LICENSE}",
    ],
    "0bsd": [
        "@0bsd",
        f"(?:zero clause @bsd)(?: {_LICENSE})?",
        f"@bsd zero clause(?: {_LICENSE})?",
    ],
    "isc": [f"@isc {_LICENSE}", "license identifier @isc"],
    "zlib": [f"@zlib (?:libpng )?{_LICENSE}", "license identifier @zlib"],
    "bsl-1.0": [f"@boost software {_LICENSE}(?: {_VERSION}1 0)?", "@bsl 1 0"],
    "mpl-2.0": [
        f"@mozilla public {_LICENSE} {_VERSION}2(?: 0)?",
        f"@mpl {_VERSION}2(?: 0)?",
    ],
    "mpl-1.1": [f"@mozilla public {_LICENSE} {_VERSION}1 1", f"@mpl {_VERSION}1 1"],
    "epl-2.0": [f"@eclipse public {_LICENSE} {_VERSION}2 0", f"@epl {_VERSION}2 0"],
    "epl-1.0": [f"@eclipse public {_LICENSE} {_VERSION}1 0", f"@epl {_VERSION}1 0"],
    "edl-1.0": [f"@eclipse distribution {_LICENSE}"],
    "cddl": [f"common development and @distribution {_LICENSE}", "@cddl 1 [01]"],
    "cpl-1.0": [f"@common public {_LICENSE}", "@cpl 1 0"],
    "cpal-1.0": [f"common public @attribution {_LICENSE}", "@cpal 1 0"],
    "ipl-1.0": [f"@ibm public {_LICENSE}"],
    "eupl": [f"@european union public {_LICENSE}", f"@eupl(?: {_VERSION}1 [012])?"],
    "cecill": ["@cecill(?: [bc]| [12] [01])?"],
    "artistic-2.0": [f"@artistic (?:{_LICENSE} )?{_VERSION}2 0"],
    "artistic-1.0": [
        f"@artistic (?:{_LICENSE} )?{_VERSION}1 0",
        "under the same terms as @perl itself",
    ],
    "afl": [f"@academic free {_LICENSE}", "@afl [23] [01]"],
    "osl": [f"open @software {_LICENSE}", "@osl [123] [01]"],
    "ecl-2.0": [f"@educational community {_LICENSE}", "@ecl 2 0"],
    "ms-pl": [f"@microsoft public {_LICENSE}", "license identifier @ms pl"],
    "ms-rl": [f"microsoft @reciprocal {_LICENSE}"],
    "apsl": [f"@apple public source {_LICENSE}", "@apsl [12] [012]"],
    "ncsa": [f"(?:university of illinois )?@ncsa (?:open source )?{_LICENSE}"],
    "psf-2.0": [f"@python software foundation {_LICENSE}", f"@psf (?:{_LICENSE}|2 0)"],
    "php": [f"@php {_LICENSE}"],
    "ruby": [f"@ruby (?:s )?{_LICENSE}"],
    "postgresql": [f"@postgresql {_LICENSE}"],
    "openssl": [f"@openssl {_LICENSE}"],
    "openldap": [f"@openldap public {_LICENSE}"],
    "sleepycat": [f"@sleepycat (?:public )?{_LICENSE}"],
    "vim": [f"@vim {_LICENSE}"],
    "w3c": [f"@w3c (?:software|document) (?:notice and |and document )?{_LICENSE}"],
    "unicode": [f"@unicode (?:inc )?{_LICENSE}"],
    "zpl": [f"@zope public {_LICENSE}", "@zpl 2 [01]"],
    "lppl": [f"@latex project public {_LICENSE}", "@lppl"],
    "ofl-1.1": [f"(?:sil )?open @font {_LICENSE}", "@ofl 1 1"],
    "upl-1.0": [f"universal @permissive {_LICENSE}", "@upl 1 0"],
    "blueoak-1.0.0": [f"blue @oak model {_LICENSE}", "@blueoak 1 0 0"],
    "mulanpsl": [f"@mulan (?:psl|permissive software {_LICENSE})", "@mulanpsl"],
    "wtfpl": ["@wtfpl"],
    "beerware": [f"@beer ware {_LICENSE}", "@beerware"],
    "unlicense": ["(?:the|identifier) @unlicense"],
    "cc0-1.0": ["@cc0(?: 1 0)?(?: universal)?", "@creative commons (?:zero|cc0)"],
    "odbl-1.0": [f"open @database {_LICENSE}", "@odbl"],
    "odc-by-1.0": [f"open data commons @attribution {_LICENSE}", "@odc by"],
    "pddl-1.0": [f"public domain @dedication and {_LICENSE}"],
    "cdla-permissive": [
        f"community data {_LICENSE} agreement @permissive",
        "@cdla permissive",
    ],
    "cdla-sharing": [f"community data {_LICENSE} agreement @sharing", "@cdla sharing"],
    "ogl-uk": ["open @government licence", "@ogl uk"],
    "etalab-2.0": ["licence @ouverte", "@etalab 2 0"],
    "dl-de": ["@datenlizenz deutschland"],
    "lal": ["licence art @libre"],
    "sspl-1.0": [f"@server side public {_LICENSE}", "@sspl"],
    "busl-1.1": [f"@business source {_LICENSE}", "@busl 1 1"],
    "elastic-2.0": [f"@elastic {_LICENSE}(?: {_VERSION}2 0)?"],
    "polyform": [
        "@polyform (?:noncommercial|strict|shield|perimeter|small business|free trial|internal use)"
    ],
    "commons-clause": ["@commons clause"],
    "hippocratic": [f"@hippocratic {_LICENSE}"],
    "openrail": ["@openrail(?: m)?", f"@responsible ai {_LICENSE}"],
    "classpath-exception": ["@classpath exception"],
    "llvm-exception": ["@llvm exceptions?"],
    "gcc-exception": ["@gcc (?:runtime library )?exception"],
}

# Unversioned license families, and statements that reserve or waive all rights.
_FAMILY_PATTERNS = {
    "mit": [
        "@mit (?:licence|licen[sc]ed|style licen[sc]e)",
        "(?:licence|licencia) @mit",
        "der mit @lizenz",
    ],
    "apache": [
        "@apache (?:licence|licen[sc]ed|software licen[sc]e|lizenz)",
        "(?:licence|licencia) @apache",
    ],
    "bsd": ["@bsd (?:style |like )?licen[sc]ed?"],
    "gpl": [
        f"gnu @general public {_LICENSE}",
        "(?:gnu|the) @gpl",
        "@gpl licen[sc]ed?",
        "licence @publique générale",
    ],
    "lgpl": [f"(?:gnu )?(?:lesser|library) @general public {_LICENSE}", "@lgpl"],
    "agpl": [f"(?:gnu )?@affero (?:general public {_LICENSE}|gpl)", "@agpl"],
    "gfdl": [f"@gnu free documentation {_LICENSE}", "@gfdl"],
    "mpl": [f"@mozilla public {_LICENSE}"],
    "epl": [f"@eclipse public {_LICENSE}"],
    "artistic": [f"(?:perl|under the) @artistic {_LICENSE}"],
    "creative-commons": [
        f"@creative commons (?:{_LICENSE}|lizenz)",
        "(?:licence|licencia) @creative commons",
    ],
    "public-domain": [
        "(?:is in|are in|released into|placed in(?:to)?|dedicated to) the public @domain"
    ],
    "all-rights-reserved": [
        "all rights @reserved",
        "alle rechte @vorbehalten",
        "tous droits @réservés",
        "todos los derechos @reservados",
        "todos os direitos @reservados",
        "tutti i diritti @riservati",
        "alle rechten @voorbehouden",
    ],
    "proprietary": [
        "@proprietary and confidential",
        "confidential and @proprietary",
        f"end user {_LICENSE} @agreement",
        "no part of this (?:publication|book|document|work) may be @reproduced",
    ],
    "non-commercial": [
        "for (?:personal (?:and )?)?non @commercial (?:use|purposes) only"
    ],
}

# GNU licenses as (identifier, full name pattern, versions).
_GNU = (
    ("agpl", "affero @general public", ("3.0",)),
    ("lgpl", "(?:lesser|library) @general public", ("2.1", "2.0", "3.0")),
    ("gpl", "@general public", ("1.0", "2.0", "3.0")),
    ("gfdl", "free @documentation", ("1.1", "1.2", "1.3")),
)

# Creative Commons conditions other than attribution, their valid combinations, and the license versions.
_CC_WORDS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_CONDITIONS = (("nc", "sa"), ("nc", "nd"), ("nc",), ("sa",), ("nd",), ())
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_rules(
    patterns: Mapping[str | None, Sequence[str]], confidence: float
) -> list[Rule]:
    return [
        Rule(label, pattern, confidence)
        for label, variants in patterns.items()
        for pattern in variants
    ]


def _gnu_rules() -> Iterator[Rule]:
    for license_id, name, versions in _GNU:
        for version in versions:
            major, minor = version.split(".")
            minor_pattern = "(?: 0)?" if minor == "0" else f" {minor}"
            publisher = "(?:as published by the free software foundation )?(?:either )?"
            for pattern in (
                f"(?:gnu )?{name} {_LICENSE} {publisher}{_VERSION}{major}{minor_pattern}",
                f"(?:gnu |the )?@{license_id} {_VERSION}{major}{minor_pattern}",
                f"@{license_id}v{major}{minor_pattern}",
            ):
                yield Rule(
                    f"{license_id}-{version}-or-later", f"{pattern} {_OR_LATER}", 0.9
                )
                yield Rule(f"{license_id}-{version}", pattern, 0.9)


def _creative_commons_rules() -> Iterator[Rule]:
    for conditions in _CC_CONDITIONS:
        code = " ".join(["by", *conditions])
        label = "-".join(["cc", "by", *conditions])
        name = " ".join(
            ["@creative commons attribution", *map(_CC_WORDS.get, conditions)]
        )
        for pattern in (f"@cc {code}", f"@creativecommons org licenses {code}", name):
            for version in _CC_VERSIONS:
                yield Rule(
                    f"{label}-{version}",
                    f"{pattern} (?:{_LICENSE} )?{version.replace('.', ' ')}",
                    0.9,
                )
            yield Rule(label, pattern, 0.7)


PLAIN_RULES = tuple(_build_rules(PLAIN_NAMES, 0.6))

RULES = (
    *_build_rules(_SUPPRESSION_PATTERNS, 0.0),
    *_build_rules(_TEXT_PATTERNS, 1.0),
    *_build_rules(_URL_PATTERNS, 0.95),
    *_build_rules(_NAME_PATTERNS, 0.9),
    *_gnu_rules(),
    *_creative_commons_rules(),
    *_build_rules(_FAMILY_PATTERNS, 0.7),
    *PLAIN_RULES,
)
