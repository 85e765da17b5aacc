"""Find licences named in texts: fixed phrases, and ordered signature rules over the words.

Every licence of the catalogue gives several regular expressions, one for each way of citing it.
Further rules know licences by passages of their own text, their notices and their addresses.
A rule is tried only where the words occur that each of its matches holds.  All detections are
collected, then those that lie inside a longer one, or in the same place as one of a surer rule,
are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word characters are digits, letters and everything beyond ASCII; A-Z count as lower case.
NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Places where exactly these words stand one after the other always count.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label | starts of words, one of which is in every form of the name and acronym | name over lower-case words | version | acronym
#: A licence with a version is also known without it, by its label without the version.
CATALOGUE = """
afl-3 | academic afl | academic free licen[sc]e | 3(?: 0)? | afl
agpl-3 | affero agpl | (?:gnu )?affero (?:general public licen[sc]e|gpl) | 3(?: 0)? | (?:gnu )?agpl
apache-1.1 | apache | apache(?: software)? licen[sc]e | 1 1 | apache
apache-2 | apache | apache(?: software)? licen[sc]e | 2(?: 0)? | apache
apsl-2 | apple apsl | apple public source licen[sc]e | 2(?: 0)? | apsl
artistic-1 | artistic | artistic licen[sc]e | 1(?: 0)? | artistic
artistic-2 | artistic | artistic licen[sc]e | 2(?: 0)? | artistic
beerware | beerware beer | beer ?ware licen[sc]e | | beerware
blueoak-1 | blue | blue oak model licen[sc]e | 1(?: 0 0)? | blueoak
bsd | bsd berkeley | (?:bsd|berkeley software distribution)(?: style)? licen[sc]e | | bsd
bsd-0 | zero 0bsd bsd | (?:bsd zero clause|zero clause bsd|bsd 0 clause|0 clause bsd) licen[sc]e | | 0bsd
bsd-2 | bsd freebsd simplified | (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) licen[sc]e | | bsd 2 clause
bsd-3 | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) licen[sc]e | | bsd 3 clause
bsd-4 | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) licen[sc]e | | bsd 4 clause
bsl-1 | boost bsl | boost software licen[sc]e | 1(?: 0)? | bsl
busl-1.1 | business busl | business source licen[sc]e | 1 1 | busl
cc | creative | creative commons licen[sc]e | | creative commons
cc-by | creative cc | creative commons attribution{cc} | | cc by(?: [1-4] [05])?
cc-by-nc | creative cc | creative commons attribution non ?commercial{cc} | | cc by nc(?: [1-4] [05])?
cc-by-nc-nd | creative cc | creative commons attribution non ?commercial no ?deriv(?:ative)?s?{cc} | | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | creative cc | creative commons attribution non ?commercial share ?alike{cc} | | cc by nc sa(?: [1-4] [05])?
cc-by-nd | creative cc | creative commons attribution no ?deriv(?:ative)?s?{cc} | | cc by nd(?: [1-4] [05])?
cc-by-sa | creative cc | creative commons attribution share ?alike{cc} | | cc by sa(?: [1-4] [05])?
cc0 | cc0 zero | (?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?(?: public domain dedication| licen[sc]e) | | cc0(?: 1 0)?
cddl-1 | development cddl | common development and distribution licen[sc]e | 1(?: 0)? | cddl
cecill-2.1 | cecill | cecill(?: free software)? licen[sc]e(?: agreement)? | 2 1 | cecill
cpal-1 | attribution cpal | common public attribution licen[sc]e | 1(?: 0)? | cpal
cpl-1 | common cpl | common public licen[sc]e | 1(?: 0)? | cpl
ecl-2 | educational ecl | educational community licen[sc]e | 2(?: 0)? | ecl
epl-1 | eclipse epl | eclipse public licen[sc]e | 1(?: 0)? | epl
epl-2 | eclipse epl | eclipse public licen[sc]e | 2(?: 0)? | epl
eupl-1.2 | european eupl | european union public licen[sc]e | 1 2 | eupl
fdl-1.3 | documentation gfdl | (?:gnu )?free documentation licen[sc]e | 1 3 | (?:gnu )?gfdl
gpl-2 | general gpl gnu | (?:gnu )?general public licen[sc]e | 2(?: 0)? | (?:gnu )?gpl
gpl-3 | general gpl gnu | (?:gnu )?general public licen[sc]e | 3(?: 0)? | (?:gnu )?gpl
isc | isc internet | (?:isc|internet systems consortium) licen[sc]e | | isc
lgpl-2 | library lgpl | (?:gnu )?library general public licen[sc]e | 2(?: 0)? | (?:gnu )?lgpl
lgpl-2.1 | lesser lgpl | (?:gnu )?lesser (?:general public licen[sc]e|gpl) | 2 1 | (?:gnu )?lgpl
lgpl-3 | lesser lgpl | (?:gnu )?lesser (?:general public licen[sc]e|gpl) | 3(?: 0)? | (?:gnu )?lgpl
lppl-1.3 | latex lppl | latex project public licen[sc]e | 1 3c? | lppl
mit | mit expat | (?:mit|expat|mit x11) licen[sc]e | | mit
mit-0 | mit | mit no attribution licen[sc]e | | mit 0
mpl-1.1 | mozilla mpl | mozilla public licen[sc]e | 1 1 | mpl
mpl-2 | mozilla mpl | mozilla public licen[sc]e | 2(?: 0)? | mpl
ms-pl | microsoft ms | microsoft public licen[sc]e | | ms pl
ms-rl | microsoft ms | microsoft reciprocal licen[sc]e | | ms rl
mulan-2 | mulan | mulan permissive software licen[sc]e | 2(?: 0)? | mulanpsl
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e | | ncsa
odbl-1 | database odbl | open (?:data commons open )?database licen[sc]e | 1(?: 0)? | odbl
odc-by-1 | commons odc | open data commons attribution licen[sc]e | 1(?: 0)? | odc by
ofl-1.1 | font ofl | (?:sil )?open font licen[sc]e | 1 1 | ofl
osl-3 | open osl | open software licen[sc]e | 3(?: 0)? | osl
php-3 | php | php licen[sc]e | 3(?: 01?)? | php
postgresql | postgresql | postgresql licen[sc]e | | postgresql
python-2 | python psf | (?:python(?: software foundation)?|psf) licen[sc]e | 2(?: 0)? | (?:psf|python)
qpl-1 | public qpl | q public licen[sc]e | 1(?: 0)? | qpl
sspl-1 | server sspl | server side public licen[sc]e | 1(?: 0)? | sspl
unicode-3 | unicode | unicode licen[sc]e | 3(?: 0)? | unicode
unlicense | unlicense | unlicense | | unlicense
upl-1 | permissive upl | universal permissive licen[sc]e | 1(?: 0)? | upl
vim | vim | vim licen[sc]e | | vim
w3c | w3c | w3c software(?: notice and)? licen[sc]e | | w3c
wtfpl | fuck wtfpl | do what the fuck you want to public licen[sc]e | | wtfpl
x11 | x11 | x11 licen[sc]e | | x11
zlib | zlib | zlib(?: libpng)? licen[sc]e | | zlib
zpl-2.1 | zope zpl | zope public licen[sc]e | 2 1 | zpl
"""
#: What stands between a name and its version.
VERSION = "(?:(?: as published by the free software foundation(?: either)?)? version | ?v ?| )"
#: What may follow the name of a Creative Commons licence.
CC_TAIL = "(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?"
#: Acronyms that are also names of other things: without a version they name no licence.
ORDINARY = {"php", "python", "unicode"}

#: Ways of citing a licence, the surest first: start of a word that each holds, pattern around the name or identifier, score.
CITATIONS = [
    ("spdx", r"spdx licen[sc]e identifier {id}", 1.0),
    ("licen", r"licen[sc]ed under (?:the |an? )?(?:terms of (?:the )?)?(?:{name}|{id})", 0.95),
    ("under", r"(?:released|distributed|available|published|provided|redistribute it(?: and or modify it)?) under (?:the |an? )?(?:terms of (?:the )?)?(?:{name}|{id})", 0.9),
    ("", r"(?:subject to|governed by|see|according to) (?:the )?(?:terms of (?:the )?)?{name}", 0.8),
    ("", r"{name}", 0.7),
]

#: label | starts of words, one of which is in every match | words of a licence's own text, notice or address, or an identifier that means nothing else
PASSAGES = """
agpl | agpl | agpl
agpl-3 | agpl | agpl{v}?3(?: 0)?(?: only| or later)?
agpl-3 | affero | version 3(?: 0)? of the (?:gnu )?affero general public licen[sc]e
agpl-3 | affero | gnu affero general public licen[sc]e is a free copyleft licen[sc]e
apache | apache | this product includes software developed (?:by|at) the apache software foundation
apache-2 | apache | apache{v}?2(?: 0)?(?! [0-9])
apache-2 | apache | version 2(?: 0)? of the apache licen[sc]e
apache-2 | apache | apache org licenses license 2 0
apache-2 | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) licen[sc]e
artistic-1 | artistic | copyright holder maintains some semblance of artistic control
artistic-2 | establishes | this licen[sc]e establishes the terms under which a given free software package may be copied modified distributed
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
bsd | redistribution | redistribution and use in source and binary forms
bsd-2 | redistribution | redistribution and use in source and binary forms(?: [^ ]+){20,90}? provided with the distribution this software is provided
bsd-3 | redistribution | redistribution and use in source and binary forms(?: [^ ]+){20,90}? provided with the distribution(?: [^ ]{1,3})? (?:neither )?the names? of
bsd-3 | redistribution | redistribution and use in source and binary forms(?: [^ ]+){20,90}? provided with the distribution(?: [^ ]{1,3})? neither the names?
bsd-4 | redistribution | redistribution and use in source and binary forms(?: [^ ]+){20,90}? provided with the distribution(?: [^ ]{1,3})? all advertising materials mentioning
bsd-0 | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
bsl-1 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-nc-nd | creativecommons cc | (?:creativecommons org licenses|cc) by nc nd(?: [1-4] [05])?
cc-by-nc-sa | creativecommons cc | (?:creativecommons org licenses|cc) by nc sa(?: [1-4] [05])?
cc-by-nd | creativecommons cc | (?:creativecommons org licenses|cc) by nd(?: [1-4] [05])?
cc-by-sa | creativecommons cc | (?:creativecommons org licenses|cc) by sa(?: [1-4] [05])?
cc-by | cc | cc by [1-4] [05]
cc-by-nc | cc | cc by nc [1-4] [05]
cc0 | creativecommons cc0 | creativecommons org publicdomain zero(?: 1 0)?|cc0(?: 1 0)?
cc0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0 | deed | the person who associated a work with this deed has dedicated the work to the public domain
cddl | cddl | cddl
cddl-1 | cddl | cddl{v}?1(?: 0)?
epl | eclipse | the accompanying program is provided under the terms of this eclipse public licen[sc]e
eupl | eupl | eupl
eupl-1.2 | eupl | eupl{v}?1 2
fdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e
fdl-1.3 | documentation | gnu free documentation licen[sc]e version 1 3 or any later version
gpl | gpl | (?:gnu )?gpl
gpl-2 | gpl | (?:gnu )?gpl{v}?2(?: 0)?(?: only| or later)?
gpl-3 | gpl | (?:gnu )?gpl{v}?3(?: 0)?(?: only| or later)?
gpl-2 | general | version 2(?: 0)? of the (?:gnu )?general public licen[sc]e
gpl-3 | general | version 3(?: 0)? of the (?:gnu )?general public licen[sc]e
gpl-2 | freedom | licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licen[sc]e
gpl-3 | copyleft | gnu general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works
isc | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
lgpl | lgpl | (?:gnu )?lgpl
lgpl-2.1 | lgpl | (?:gnu )?lgpl{v}?2 1(?: only| or later)?
lgpl-3 | lgpl | (?:gnu )?lgpl{v}?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lesser | version 2 1 of the (?:gnu )?lesser general public licen[sc]e
lgpl-3 | lesser | version 3(?: 0)? of the (?:gnu )?lesser general public licen[sc]e
lgpl-3 | lesser | gnu lesser general public licen[sc]e incorporates the terms and conditions of version 3 of the gnu general public licen[sc]e
mit | permission | permission is hereby granted free of charge
mit-0 | permission | permission is hereby granted free of charge(?: [^ ]+){30,70}? furnished to do so the software is provided
mpl-2 | mpl | mpl{v}?2(?: 0)?
mpl-2 | covered | covered software is provided under this licen[sc]e on an as is basis
ncsa | permission | permission is hereby granted free of charge(?: [^ ]+){10,30}? to deal with the software without restriction
odbl | odbl | odbl
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
php-3 | php | this product includes php software freely available from
postgresql | permission | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
python-2 | python | this licen[sc]e agreement is between the python software foundation
sspl | sspl | sspl
unicode | permission | permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
unlicense | unencumbered | this is free and unencumbered software released into the public domain
w3c | licensee | by obtaining(?: using and or copying)? this work you the licensee agree that you have read understood and will comply
wtfpl | fuck wtfpl | you just do what the fuck you want to|wtfpl
x11 | permission | permission is hereby granted free of charge(?: [^ ]+){60,220}? except as contained in this notice the names? of
zlib | authors | in no event will the authors be held liable for any damages arising from the use of this software
zlib | altered | altered source versions must be plainly marked as such
"""
PASSAGE_SCORE = 0.7


@dataclass(frozen=True)
class Rule:
    label: str
    cited: bytes
    named: tuple[bytes, ...]
    text: bytes
    score: float

    @cached_property
    def pattern(self) -> re.Pattern[bytes]:
        """Compiled when first tried: most texts need few rules."""
        return re.compile(self.text)


def _columns(table: str) -> list[list[str]]:
    return [[part.strip() for part in re.split(r"(?<= )\|", line)] for line in table.strip().splitlines()]


@cache
def rules(catalogue: str = CATALOGUE, passages: str = PASSAGES) -> list[Rule]:
    """All signature rules: citations of names, the surest first, then passages."""
    forms: dict[tuple[str, str, str], str] = {}
    for label, starts, name, version, acronym in _columns(catalogue):
        name = name.replace("{cc}", CC_TAIL)
        if version:
            forms[label, f"{name}{VERSION}{version}", f"{acronym}{VERSION}?{version}(?: only| or later)?"] = starts
            label = label.rpartition("-")[0]
        forms[label, name, name if any(word in acronym for word in ORDINARY) else acronym] = starts
    found = [(label, cited, starts, citation.format(name=f"(?:{name})", id=f"(?:{identifier})"), score) for cited, citation, score in CITATIONS for (label, name, identifier), starts in forms.items()]
    found += [(label, "", starts, f"(?:{passage.replace('{v}', VERSION)})", PASSAGE_SCORE) for label, starts, passage in _columns(passages)]
    return [
        Rule(label, f" {cited}".encode(), tuple(f" {start}".encode() for start in starts.split()), f" {pattern}(?= )".encode(), score)
        for label, cited, starts, pattern, score in found
    ]


def by_start(ordered: list[Rule]) -> dict[bytes, list[int]]:
    """The places in ``ordered`` of the rules that each start of a word lets run."""
    places: dict[bytes, list[int]] = {}
    for i, rule in enumerate(ordered):
        for start in rule.named:
            places.setdefault(start, []).append(i)
    return places


def _possible(line: bytes, ordered: list[Rule], places: dict[bytes, list[int]]) -> list[Rule]:
    """The rules whose words occur in ``line``, in order; no other can match."""
    words = b" " + b" ".join(set(line.split()))
    named = sorted({i for start, rules_of in places.items() if start in words for i in rules_of})
    return [ordered[i] for i in named if ordered[i].cited in words]


def _detect(line: bytes, ordered: list[Rule], places: dict[bytes, list[int]]) -> list[tuple[int, int, str, float]]:
    """``start, end, label, score`` of the detections that lie in no longer one, in order.

    Of those in the same place the one of the first rule stays.
    """
    possible = _possible(line, ordered, places)
    found = sorted((m.start(), -m.end(), i) for i, rule in enumerate(possible) for m in rule.pattern.finditer(line))
    kept = []
    reached = 0
    for start, end, i in found:
        if -end > reached:  # else an earlier start reaches as far, or the same place is taken
            reached = -end
            kept.append((start, reached, possible[i].label, possible[i].score))
    return kept


def scan_licenses(text: Column, phrases: dict[str, str] | None = None) -> Column:
    """What licences ``text`` names.

    A struct of ``n_words``; ``places array<struct<word, label>>``, each place of a fixed phrase by
    the number of its first word, in order; ``detections array<struct<word, n_words, label, score>>``,
    what the signature rules found.  A null or empty text has no words and empty arrays.
    """
    phrases = PHRASES if phrases is None else phrases
    schema = "n_words bigint, places array<struct<word: bigint, label: string>>, detections array<struct<word: bigint, n_words: bigint, label: string, score: double>>"
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
            ("detections", pa.list_(pa.struct([("word", pa.int64()), ("n_words", pa.int64()), ("label", pa.string()), ("score", pa.float64())]))),
        ]
    )

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordered = rules()
        starts = by_start(ordered)
        wanted = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
        for batch in batches:
            out = []
            for text in batch.to_pylist():
                words = (text or "").encode().translate(NORMAL).split()
                line = b" " + b" ".join(words) + b" "
                places = []
                for phrase, label in wanted:
                    at = line.find(phrase)
                    while at >= 0:
                        places.append({"word": line.count(b" ", 0, at), "label": label})
                        at = line.find(phrase, at + 1)
                detections = [
                    {"word": line.count(b" ", 0, a), "n_words": line.count(b" ", a, b), "label": label, "score": score}
                    for a, b, label, score in _detect(line, ordered, starts)
                ]
                out.append({"n_words": len(words), "places": sorted(places, key=lambda p: (p["word"], p["label"])), "detections": detections})
            yield pa.array(out, kind)

    return scan(text)
