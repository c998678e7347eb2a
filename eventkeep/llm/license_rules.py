"""License signature rules: names, identifiers, URLs and distinctive phrases.

Patterns are Java regular expressions applied to normalised text: lowercase words separated by
single spaces, without punctuation, so ``GPL-2.0`` becomes ``gpl 2 0``. They match whole words.
Every match of a rule contains one of its keywords. Rule order breaks ties.
"""

from typing import NamedTuple

# Priorities, lowest first: a bare name, a name with a version or variant, license text or URL,
# and a negated mention stating that a license does not apply.
NAME, EDITION, WORDING, DENIAL = 1, 2, 3, 4
CONFIDENCE = {NAME: 0.6, EDITION: 0.85, WORDING: 0.95, DENIAL: 0.0}


class Rule(NamedTuple):
    # None for a rule that only suppresses other matches.
    label: str | None
    priority: int
    # Space-separated.
    keywords: str
    pattern: str


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_ANY_LICENSE_NAME = f"(?:gnu {_GPL}|gpl|mit {_LICENSE}|apache {_LICENSE}|bsd {_LICENSE}|cc by|creative commons)"

_SIGNATURES = {
    None: [
        (
            DENIAL,
            "under",
            f"not (?:{_LICENSE}d|released|distributed) under (?:the |an? )?{_ANY_LICENSE_NAME}",
        ),
        (DENIAL, "covered", f"not covered by (?:the |an? )?{_ANY_LICENSE_NAME}"),
        (
            DENIAL,
            "longer",
            f"no longer (?:licen[cs]ed |available )?under (?:the )?{_ANY_LICENSE_NAME}",
        ),
        (
            DENIAL,
            "compatible incompatible",
            f"(?:in)?compatible with (?:the )?{_ANY_LICENSE_NAME}",
        ),
        (DENIAL, "gpl", "gpl (?:in)?compatible"),
        (DENIAL, "unlike", f"unlike (?:the )?{_ANY_LICENSE_NAME}"),
        (DENIAL, "domain", "not (?:yet )?(?:in the )?public domain"),
    ],
    "agpl-3.0": [
        (WORDING, "affero", f"gnu affero {_GPL} {_FSF} 3"),
        (WORDING, "agpl", "gnu org licenses agpl(?: 3 0)?"),
        (
            WORDING,
            "cooperation",
            "cooperation with the community in the case of network server",
        ),
        (EDITION, "affero", f"(?:gnu )?affero {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
        (EDITION, "agpl agplv3 agpl3", "agpl ?v?3(?: 0)?"),
    ],
    "agpl": [
        (NAME, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
        (NAME, "agpl", "agpl"),
    ],
    "lgpl-3.0": [
        (WORDING, "lesser", f"gnu lesser {_GPL} {_FSF} 3"),
        (WORDING, "lgpl", "gnu org licenses lgpl 3 0"),
        (EDITION, "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
        (EDITION, "lgpl lgplv3 lgpl3", "lgpl ?v?3(?: 0)?"),
    ],
    "lgpl-2.1": [
        (WORDING, "lesser", f"gnu lesser {_GPL} {_FSF} 2 1"),
        (WORDING, "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
        (EDITION, "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}2 1"),
        (EDITION, "lgpl lgplv2 lgpl2", "lgpl ?v?2 1"),
    ],
    "lgpl-2.0": [
        (WORDING, "gnu", f"gnu library {_GPL} {_FSF} 2"),
        (EDITION, "gnu", f"gnu library {_GPL}"),
        (EDITION, "lgpl lgplv2 lgpl2", "lgpl ?v?2(?: 0)?"),
    ],
    "lgpl": [
        (NAME, "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl)"),
        (NAME, "lgpl", "lgpl"),
    ],
    "gpl-3.0": [
        (WORDING, "gnu", f"gnu {_GPL} {_FSF} 3"),
        (WORDING, "gpl", "gnu org licenses gpl 3 0"),
        (WORDING, "copyleft", f"gnu {_GPL} is a free copyleft {_LICENSE} for software"),
        (EDITION, "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
        (EDITION, "gnu", f"version 3 of the gnu {_GPL}"),
        (EDITION, "gpl gplv3 gpl3", "gpl(?: version | ?v?)3(?: 0)?"),
    ],
    "gpl-2.0": [
        (WORDING, "gnu", f"gnu {_GPL} {_FSF} 2"),
        (WORDING, "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
        (EDITION, "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
        (EDITION, "gnu", f"version 2 of the gnu {_GPL}"),
        (EDITION, "gpl gplv2 gpl2", "gpl(?: version | ?v?)2(?: 0)?"),
    ],
    "gpl-1.0": [
        (WORDING, "gnu", f"gnu {_GPL} {_FSF} 1"),
        (EDITION, "gpl gplv1", "gplv1|gpl v?1 0"),
    ],
    "gpl": [
        (NAME, "gnu", "gnu general public license"),
        (NAME, "gnu", "gnu general public licence"),
        (NAME, "gnu", f"gnu public {_LICENSE}"),
        (NAME, "gpl", "(?:gnu )?gpl"),
        (NAME, "gnu", "licence publique générale gnu"),
        (NAME, "gnu", "licencia pública general (?:de )?gnu"),
    ],
    "gfdl": [
        (WORDING, "invariant", "no invariant sections no front cover texts"),
        (WORDING, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (NAME, "gnu", f"gnu free documentation {_LICENSE}"),
        (NAME, "gfdl fdl", "gfdl|gnu fdl"),
        (NAME, "gnu", "gnu lizenz für freie dokumentation"),
    ],
    "apache-2.0": [
        (WORDING, "apache", "apache org licenses license 2 0"),
        (
            WORDING,
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (WORDING, "spdx", "spdx license identifier apache 2 0"),
        (
            EDITION,
            "apache",
            f"apache (?:software |public )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        (EDITION, "apache apache2", f"apache ?2(?: 0)? {_LICENSE}d?"),
        (EDITION, "apache", "under (?:the )?apache v?2(?: 0)?"),
        (EDITION, "asl alv2", "asl 2 0|alv2"),
    ],
    "apache-1.1": [
        (WORDING, "apache", "nor may apache appear in their names?"),
        (EDITION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ],
    "apache": [
        (NAME, "apache", "apache license"),
        (NAME, "apache", f"apache (?:licence|licensed|software {_LICENSE})"),
        (NAME, "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ],
    "mit-0": [
        (WORDING, "spdx", "spdx license identifier mit 0"),
        (EDITION, "attribution", "mit no attribution"),
    ],
    # "mit" is also a common German word, so each rule uses another word as its keyword.
    "mit": [
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a"
            " copy of this software",
        ),
        (
            WORDING,
            "substantial",
            "included in all copies or substantial portions of the software",
        ),
        (WORDING, "opensource", "opensource org licenses? mit"),
        (WORDING, "spdx", "spdx license identifier mit"),
        (NAME, "license", "mit license"),
        (NAME, "licence licensed", "mit (?:licence|licensed)"),
        (NAME, "licensed released", "(?:licensed|released) under mit"),
        (NAME, "expat", f"expat {_LICENSE}"),
        (NAME, "lizenz", "unter der mit lizenz"),
        (NAME, "licence licencia", "licen(?:ce|cia) mit"),
    ],
    "bsd-4-clause": [
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this",
        ),
        (EDITION, "bsd", "bsd 4 clause|(?:4|four) clause bsd"),
        (EDITION, "bsd", f"original bsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        (
            WORDING,
            "endorse",
            "be used to endorse or promote products derived from this software",
        ),
        (EDITION, "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
        (EDITION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ],
    "bsd-2-clause": [
        (EDITION, "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
        (EDITION, "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ],
    "0bsd": [
        (EDITION, "0bsd", "0bsd"),
        (EDITION, "bsd", "zero clause bsd|bsd zero clause"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms",
        ),
        (NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ],
    "isc": [
        (
            WORDING,
            "fee",
            "distribute this software for any purpose with or without fee is hereby"
            " granted provided",
        ),
        (NAME, "isc", f"isc {_LICENSE}|identifier isc"),
    ],
    "mpl-2.0": [
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (WORDING, "mozilla", "mozilla org (?:en us )?mpl 2 0"),
        (EDITION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (EDITION, "mpl mplv2", "mpl v?2 0|mplv2"),
    ],
    "mpl-1.1": [
        (EDITION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        (EDITION, "mpl", "mpl v?1 1"),
    ],
    "mpl": [(NAME, "mozilla", f"mozilla public {_LICENSE}")],
    "epl-2.0": [
        (WORDING, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
        (EDITION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
        (EDITION, "epl", "epl v?2 0"),
    ],
    "epl-1.0": [
        (WORDING, "eclipse", "eclipse org legal epl v10"),
        (EDITION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
        (EDITION, "epl", "epl v?1 0"),
    ],
    "epl": [(NAME, "eclipse", f"eclipse public {_LICENSE}")],
    "edl": [(NAME, "eclipse", f"eclipse distribution {_LICENSE}")],
    "cddl": [
        (NAME, "distribution", f"common development and distribution {_LICENSE}"),
        (NAME, "cddl", "cddl"),
    ],
    "eupl": [
        (NAME, "european", f"european union public {_LICENSE}"),
        (NAME, "eupl", "eupl"),
        (NAME, "publique", "licence publique de l union européenne"),
    ],
    "cecill": [(NAME, "cecill", "cecill(?: [bc])?")],
    "artistic-2.0": [
        (EDITION, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0")
    ],
    "artistic": [
        (WORDING, "perl", "under the same terms as (?:the )?perl"),
        (NAME, "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ],
    "bsl-1.0": [
        (WORDING, "boost", "boost org license 1 0"),
        (
            WORDING,
            "hereby",
            "hereby granted free of charge to any person or organization",
        ),
        (NAME, "boost", f"boost software {_LICENSE}"),
    ],
    "zlib": [
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ],
    "unlicense": [
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ],
    "wtfpl": [(NAME, "wtfpl", "wtfpl")],
    "beerware": [
        (WORDING, "beer", "you can buy me a beer in return"),
        (NAME, "beer beerware", f"beer ?ware {_LICENSE}"),
    ],
    "python": [
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf (?:{_LICENSE}|2 0)"),
    ],
    "php": [(NAME, "php", f"php {_LICENSE}")],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{_LICENSE}")],
    "postgresql": [(NAME, "postgresql", f"postgresql {_LICENSE}")],
    "openssl": [
        (WORDING, "openssl", "includes software developed by the openssl project"),
        (NAME, "openssl", f"openssl {_LICENSE}"),
    ],
    "ncsa": [(NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}")],
    "x11": [(NAME, "x11", f"x11 {_LICENSE}")],
    "afl": [
        (NAME, "academic", f"academic free {_LICENSE}"),
        (EDITION, "afl", "afl (?:2 1|3 0)"),
    ],
    "osl": [
        (NAME, "software", f"open software {_LICENSE}"),
        (EDITION, "osl", "osl (?:2 1|3 0)"),
    ],
    "cpl": [(NAME, "common", f"common public {_LICENSE}")],
    "cpal": [(NAME, "attribution", f"common public attribution {_LICENSE}")],
    "ecl": [(NAME, "educational", f"educational community {_LICENSE}")],
    "upl": [(NAME, "permissive", f"universal permissive {_LICENSE}")],
    "ms-pl": [
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
        (NAME, "pl", "ms pl"),
    ],
    "ms-rl": [(NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}")],
    "apsl": [(NAME, "apple", f"apple public source {_LICENSE}")],
    "zpl": [(NAME, "zope", f"zope public {_LICENSE}")],
    "lppl": [
        (NAME, "latex", f"latex project public {_LICENSE}"),
        (NAME, "lppl", "lppl"),
    ],
    "ofl": [
        (NAME, "font", f"(?:sil )?open font {_LICENSE}"),
        (EDITION, "ofl", "ofl 1 1|sil ofl"),
    ],
    "mulan": [
        (NAME, "mulan mulanpsl", f"mulan ?psl|mulan permissive software {_LICENSE}")
    ],
    "blueoak": [(NAME, "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0")],
    "unicode": [(NAME, "unicode", f"unicode (?:inc )?{_LICENSE}")],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software|document) (?:and document |notice and )?{_LICENSE}",
        )
    ],
    "sspl": [
        (NAME, "server", f"server side public {_LICENSE}"),
        (NAME, "sspl", "sspl"),
    ],
    "busl": [
        (NAME, "business", f"business source {_LICENSE}"),
        (EDITION, "busl", "busl 1 1"),
    ],
    "elastic": [(NAME, "elastic", f"elastic {_LICENSE}"), (EDITION, "elv2", "elv2")],
    "commons-clause": [(EDITION, "clause", "commons clause")],
    "polyform": [
        (NAME, "polyform", "polyform (?:noncommercial|shield|strict|small business)")
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "openrail": [
        (NAME, "openrail", "openrail"),
        (NAME, "rail", "open rail m"),
        (NAME, "responsible", f"responsible ai {_LICENSE}"),
    ],
    "cc-by-nc-nd": [
        (WORDING, "creativecommons", f"{_CC_URL} by nc nd"),
        (EDITION, "cc", "cc by nc nd"),
        (EDITION, "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
        (
            EDITION,
            "namensnennung",
            "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
        ),
        (EDITION, "commerciale", "pas d utilisation commerciale pas de modification"),
        (EDITION, "comercial nocomercial", "no ?comercial sin ?(?:obra ?)?derivadas?"),
    ],
    "cc-by-nc-sa": [
        (WORDING, "creativecommons", f"{_CC_URL} by nc sa"),
        (EDITION, "cc", "cc by nc sa"),
        (EDITION, "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
        (
            EDITION,
            "namensnennung",
            "namensnennung nicht ?kommerziell weitergabe unter gleichen",
        ),
        (
            EDITION,
            "commerciale",
            "pas d utilisation commerciale partage dans les mêmes",
        ),
        (EDITION, "comercial nocomercial", "no ?comercial compartir ?igual"),
    ],
    "cc-by-nc": [
        (WORDING, "creativecommons", f"{_CC_URL} by nc"),
        (EDITION, "cc", "cc by nc"),
        (EDITION, "attribution", f"(?:creative commons )?attribution {_NC}"),
        (EDITION, "namensnennung", "namensnennung nicht ?kommerziell"),
        (
            NAME,
            "commerciale",
            "(?:creative commons )?attribution pas d utilisation commerciale",
        ),
        (NAME, "atribución", "(?:creative commons )?atribución no ?comercial"),
    ],
    "cc-by-nd": [
        (WORDING, "creativecommons", f"{_CC_URL} by nd"),
        (EDITION, "cc", "cc by nd"),
        (EDITION, "attribution", f"(?:creative commons )?attribution {_ND}"),
        (EDITION, "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
        (EDITION, "attribution", "attribution pas de modification"),
        (EDITION, "atribución", "atribución sin ?derivadas"),
    ],
    "cc-by-sa": [
        (WORDING, "creativecommons", f"{_CC_URL} by sa"),
        (EDITION, "cc", "cc by sa"),
        (EDITION, "attribution", f"(?:creative commons )?attribution {_SA}"),
        (
            EDITION,
            "namensnennung",
            "namensnennung weitergabe unter gleichen bedingungen",
        ),
        (EDITION, "partage", "attribution partage dans les mêmes conditions"),
        (EDITION, "atribución", "atribución compartir ?igual"),
    ],
    "cc-by": [
        (WORDING, "creativecommons", f"{_CC_URL} by"),
        (NAME, "cc", "cc by"),
        (NAME, "commons", _CC),
        (
            NAME,
            "commons",
            "creative commons (?:namensnennung|atribución|reconocimiento)",
        ),
        (
            EDITION,
            "attribution",
            "attribution [234] [05] (?:international|unported|generic)",
        ),
    ],
    "cc0": [
        (WORDING, "publicdomain", "creativecommons org publicdomain zero"),
        (WORDING, "waived", "waived all copyright and related or neighbou?ring rights"),
        (EDITION, "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
        (EDITION, "zero", "(?:creative commons|cc) zero"),
    ],
    "creative-commons": [
        (NAME, "commons", f"creative commons (?:{_LICENSE}|lizenz)"),
        (NAME, "reserved", "some rights reserved"),
    ],
    "odbl": [(NAME, "database", f"open database {_LICENSE}"), (NAME, "odbl", "odbl")],
    "odc-by": [
        (NAME, "commons", f"open data commons attribution {_LICENSE}"),
        (NAME, "odc", "odc by"),
    ],
    "pddl": [(EDITION, "dedication", f"public domain dedication and {_LICENSE}")],
    "cdla": [
        (NAME, "agreement", f"community data {_LICENSE} agreement"),
        (EDITION, "cdla", "cdla (?:permissive|sharing)"),
    ],
    "ogl": [
        (NAME, "government", f"open government {_LICENSE}"),
        (EDITION, "ogl", "ogl uk [123] 0"),
    ],
    "etalab": [(NAME, "ouverte etalab", "licence ouverte|etalab 2 0")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, "art", f"free art {_LICENSE}|licence art libre")],
    "public-domain": [
        (WORDING, "publicdomain", "creativecommons org publicdomain mark"),
        (WORDING, "disclaims", "the authors? disclaims copyright to this"),
        (
            EDITION,
            "domain",
            "(?:released|placed|dedicated) (?:in|into|to) the public domain",
        ),
        (NAME, "domain", "(?:is|are) in the public domain"),
        (NAME, "gemeinfrei", "ist gemeinfrei"),
        (NAME, "domaine", "est dans le domaine public"),
        (NAME, "dominio", "(?:es de|en el) dominio público"),
    ],
    "all-rights-reserved": [
        (EDITION, "reserved", "all rights reserved"),
        (EDITION, "vorbehalten", "alle rechte vorbehalten"),
        (EDITION, "droits", "tous droits r[ée]serv[ée]s"),
        (EDITION, "derechos", "todos los derechos reservados"),
        (EDITION, "direitos", "todos os direitos reservados"),
        (EDITION, "diritti", "tutti i diritti (?:sono )?riservati"),
        (EDITION, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "proprietary": [
        (WORDING, "reproduced", "no part of this [^ ]+ may be reproduced"),
        (
            WORDING,
            "prohibited",
            "unauthori[sz]ed (?:copying|reproduction|distribution)"
            "(?: [^ ]+){0,8} (?:is|are) (?:strictly )?prohibited",
        ),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            EDITION,
            "confidential",
            "proprietary and confidential|confidential and proprietary",
        ),
        (NAME, "agreement", f"end user {_LICENSE} agreement"),
    ],
    "non-commercial": [
        (EDITION, "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
        (EDITION, "commercial", "not for commercial use|commercial use is prohibited"),
        (
            EDITION,
            "research academic",
            "for (?:research|academic) (?:use|purposes) only",
        ),
    ],
    "no-ai-training": [
        (
            WORDING,
            "train training",
            "(?:may|must) not be used (?:to train|for training)"
            " (?:ai|artificial intelligence|machine learning|language models)",
        ),
        (
            WORDING,
            "mining",
            "reserved including (?:those |rights )?for text and data mining",
        ),
        (EDITION, "noai", "noai"),
    ],
}

RULES = tuple(
    Rule(label, *rule) for label, rules in _SIGNATURES.items() for rule in rules
)
