"""License signatures as ordered rules over a text's lower-case words.

Each license has a hand-written pattern for its title and the words of its
short identifier. Together with the places where licenses are usually named
(a title, a license tag, a "licensed under" sentence, a link), they give
several hundred rules. Other common forms, and sentences that only one license
has, are signatures of their own. Names without a version give the family's label,
unless a rule with a version covers the place. A rule is gated by the words that all texts
matching its pattern have in common.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label | pattern of the title | words of the short identifier
LICENSES = """
gpl-1.0 | gnu general public licen[cs]e v(?:ersion)? ?1(?: 0)? | gpl 1 0
gpl-2.0 | gnu general public licen[cs]e v(?:ersion)? ?2(?: 0)? | gpl 2 0
gpl-3.0 | gnu general public licen[cs]e v(?:ersion)? ?3(?: 0)? | gpl 3 0
lgpl-2.0 | gnu library general public licen[cs]e(?: v(?:ersion)? ?2(?: 0)?)? | lgpl 2 0
lgpl-2.1 | gnu lesser general public licen[cs]e v(?:ersion)? ?2 1 | lgpl 2 1
lgpl-3.0 | gnu lesser general public licen[cs]e v(?:ersion)? ?3(?: 0)? | lgpl 3 0
agpl-3.0 | gnu affero general public licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)? | agpl 3 0
gfdl-1.2 | gnu free documentation licen[cs]e v(?:ersion)? ?1 2 | gfdl 1 2
gfdl-1.3 | gnu free documentation licen[cs]e v(?:ersion)? ?1 3 | gfdl 1 3
apache-1.0 | apache (?:software )?licen[cs]e v(?:ersion)? ?1(?: 0)? | apache 1 0
apache-1.1 | apache (?:software )?licen[cs]e v(?:ersion)? ?1 1 | apache 1 1
apache-2.0 | apache (?:software )?licen[cs]e v(?:ersion)? ?2(?: 0)? | apache 2 0
mit | mit license | mit
mit-0 | mit no attribution(?: licen[cs]e)? | mit 0
mit-expat | expat licen[cs]e | mit expat
bsd-1-clause | bsd (?:1|one) clause(?: licen[cs]e)? | bsd 1 clause
bsd-2-clause | (?:simplified bsd|freebsd) licen[cs]e | bsd 2 clause
bsd-3-clause | (?:new|modified|revised) bsd licen[cs]e | bsd 3 clause
bsd-4-clause | original bsd licen[cs]e | bsd 4 clause
0bsd | zero clause bsd(?: licen[cs]e)? | 0bsd
isc | isc licen[cs]e | isc
mpl-1.0 | mozilla public licen[cs]e v(?:ersion)? ?1(?: 0)? | mpl 1 0
mpl-1.1 | mozilla public licen[cs]e v(?:ersion)? ?1 1 | mpl 1 1
mpl-2.0 | mozilla public licen[cs]e v(?:ersion)? ?2(?: 0)? | mpl 2 0
epl-1.0 | eclipse public licen[cs]e v(?:ersion)? ?1(?: 0)? | epl 1 0
epl-2.0 | eclipse public licen[cs]e v(?:ersion)? ?2(?: 0)? | epl 2 0
cddl-1.0 | common development and distribution licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | cddl 1 0
cddl-1.1 | common development and distribution licen[cs]e v(?:ersion)? ?1 1 | cddl 1 1
cpl-1.0 | common public licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | cpl 1 0
eupl-1.1 | european union public licen[cs]e v(?:ersion)? ?1 1 | eupl 1 1
eupl-1.2 | european union public licen[cs]e(?: v(?:ersion)? ?1 2)? | eupl 1 2
artistic-1.0 | artistic licen[cs]e v(?:ersion)? ?1(?: 0)? | artistic 1 0
artistic-2.0 | artistic licen[cs]e (?:v(?:ersion)? ?)?2(?: 0)? | artistic 2 0
bsl-1.0 | boost software licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | bsl 1 0
busl-1.1 | business source licen[cs]e(?: v(?:ersion)? ?1 1)? | busl 1 1
sspl-1.0 | server side public licen[cs]e(?: v(?:ersion)? ?1)? | sspl 1 0
elastic-2.0 | elastic licen[cs]e(?: v(?:ersion)? ?2(?: 0)?)? | elastic 2 0
unlicense | unlicense | unlicense
wtfpl | do what the fuck you want to public licen[cs]e | wtfpl
zlib | zlib licen[cs]e | zlib
libpng-2.0 | png reference library licen[cs]e(?: v(?:ersion)? ?2)? | libpng 2 0
openssl | openssl licen[cs]e | openssl
postgresql | postgresql licen[cs]e | postgresql
python-2.0 | python (?:software foundation )?licen[cs]e(?: v(?:ersion)? ?2)? | psf 2 0
php-3.01 | php licen[cs]e(?: v(?:ersion)? ?3 01)? | php 3 01
ruby | ruby licen[cs]e | ruby
vim | vim licen[cs]e | vim
w3c | w3c software notice and licen[cs]e | w3c
x11 | x11 licen[cs]e | x11
ncsa | university of illinois ncsa open source licen[cs]e | ncsa
afl-3.0 | academic free licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)? | afl 3 0
osl-3.0 | open software licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)? | osl 3 0
ms-pl | microsoft public licen[cs]e | ms pl
ms-rl | microsoft reciprocal licen[cs]e | ms rl
ofl-1.1 | sil open font licen[cs]e(?: v(?:ersion)? ?1 1)? | ofl 1 1
odbl-1.0 | open (?:data commons open )?database licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | odbl 1 0
odc-by-1.0 | open data commons attribution licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | odc by 1 0
pddl-1.0 | public domain dedication and licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)? | pddl 1 0
cc0-1.0 | cc0(?: 1 0)?(?: universal)? | cc0 1 0
cc-by-2.0 | creative commons attribution (?:generic )?2 0 | cc by 2 0
cc-by-2.5 | creative commons attribution (?:generic )?2 5 | cc by 2 5
cc-by-3.0 | creative commons attribution (?:unported )?3 0 | cc by 3 0
cc-by-4.0 | creative commons attribution (?:international )?4 0 | cc by 4 0
cc-by-sa-3.0 | creative commons attribution share ?alike (?:unported )?3 0 | cc by sa 3 0
cc-by-sa-4.0 | creative commons attribution share ?alike (?:international )?4 0 | cc by sa 4 0
cc-by-nc-3.0 | creative commons attribution non ?commercial (?:unported )?3 0 | cc by nc 3 0
cc-by-nc-4.0 | creative commons attribution non ?commercial (?:international )?4 0 | cc by nc 4 0
cc-by-nd-3.0 | creative commons attribution no ?deriv(?:ative)?s (?:unported )?3 0 | cc by nd 3 0
cc-by-nd-4.0 | creative commons attribution no ?deriv(?:ative)?s (?:international )?4 0 | cc by nd 4 0
cc-by-nc-sa-4.0 | creative commons attribution non ?commercial share ?alike (?:international )?4 0 | cc by nc sa 4 0
cc-by-nc-nd-4.0 | creative commons attribution non ?commercial no ?deriv(?:ative)?s (?:international )?4 0 | cc by nc nd 4 0
"""

#: label | pattern of another form or of a sentence from the license's text
SIGNATURES = """
mit | mit x11 licen[cs]e
mit | mit style licen[cs]e
mit | mit licence
mit | mit licensed
mit | license mit
mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
gpl-1.0 | gpl ?v ?1(?: 0)?
gpl-1.0 | gpl version 1(?: 0)?
gpl-2.0 | gpl ?v ?2(?: 0)?
gpl-2.0 | gpl ?2
gpl-2.0 | gpl version 2(?: 0)?
gpl-2.0 | gnu general public licen[cs]e 2(?: 0)?
gpl-2.0 | gnu general public licen[cs]e as published by the free software foundation (?:either )?version 2
gpl-2.0 | version 2 of the gnu general public licen[cs]e
gpl-2.0 | version 2 of the gpl
gpl-3.0 | gpl ?v ?3(?: 0)?
gpl-3.0 | gpl ?3
gpl-3.0 | gpl version 3(?: 0)?
gpl-3.0 | gnu general public licen[cs]e 3(?: 0)?
gpl-3.0 | gnu general public licen[cs]e as published by the free software foundation (?:either )?version 3
gpl-3.0 | version 3 of the gnu general public licen[cs]e
gpl-3.0 | version 3 of the gpl
lgpl-2.0 | lgpl ?v ?2(?: 0)?
lgpl-2.1 | lgpl ?v ?2 1
lgpl-2.1 | lgpl version 2 1
lgpl-2.1 | version 2 1 of the gnu lesser general public licen[cs]e
lgpl-3.0 | lgpl ?v ?3(?: 0)?
lgpl-3.0 | lgpl version 3(?: 0)?
lgpl-3.0 | version 3 of the gnu lesser general public licen[cs]e
agpl-3.0 | agpl ?v ?3(?: 0)?
agpl-3.0 | agpl version 3(?: 0)?
agpl-3.0 | affero gpl
apache-2.0 | apache ?v?2(?: 0)?
apache-2.0 | apache licen[cs]e 2(?: 0)?
apache-2.0 | apache software licen[cs]e 2(?: 0)?
apache-2.0 | asl ?2(?: 0)?
apache-2.0 | apache org licen[cs]es licen[cs]e 2 0
apache-2.0 | you may not use this file except in compliance with the licen[cs]e
bsd-2-clause | (?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause | bsd (?:2|two) clause
bsd-3-clause | (?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause | bsd (?:3|three) clause
bsd-3-clause | bsd new
bsd-3-clause | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | (?:4|four) clause bsd(?: licen[cs]e)?
bsd-4-clause | all advertising materials mentioning features or use of this software must display the following acknowledgement
isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl-1.1 | mpl ?v?1 1
mpl-2.0 | mpl ?v?2(?: 0)?
mpl-2.0 | this source code form is subject to the terms of the mozilla public licen[cs]e
epl-1.0 | epl ?v?1(?: 0)?
epl-2.0 | epl ?v?2(?: 0)?
eupl-1.2 | eupl ?v?1 2
unlicense | this is free and unencumbered software released into the public domain
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
bsl-1.0 | boost licen[cs]e
wtfpl | do what the fuck you want to
cc0-1.0 | cc ?zero
cc0-1.0 | creative commons zero
cc0-1.0 | creativecommons org publicdomain zero 1 0
cc-by-sa-4.0 | creative commons attribution sharealike 4 0 international
cc-by-nc-4.0 | creative commons attribution noncommercial 4 0 international
cc-by-nd-4.0 | creative commons attribution noderivatives 4 0 international
cc-by-4.0 | creative commons attribution 4 0 international
"""

#: label | pattern of a license that is named without its version, or of a family of licenses
FAMILIES = """
gpl | gnu gpl
gpl | gnu public licen[cs]e
gpl | gnu general public licence
gpl | gpl licen[cs]e
gpl | gpl licen[cs]ed
gpl | under (?:the )?(?:terms of the )?gpl
lgpl | lgpl
lgpl | gnu lesser general public licen[cs]e
agpl | agpl
gfdl | gfdl
gfdl | gnu free documentation licen[cs]e
apache | apache licence
apache | apache licen[cs]ed
apache | apache software licen[cs]e
apache | apache org licen[cs]es
bsd | bsd licen[cs]e
bsd | bsd licen[cs]ed
bsd | bsd (?:style|type|like) licen[cs]e
bsd | berkeley software distribution licen[cs]e
mpl | mozilla public licen[cs]e
mpl | mozilla org mpl
epl | eclipse public licen[cs]e
epl | eclipse org legal epl
eupl | eupl
cddl | cddl
artistic | under the artistic licen[cs]e
artistic | perl artistic licen[cs]e
artistic | artistic licen[cs]e (?:txt|file)
odbl | odbl
ofl | sil ofl
ofl | open font licen[cs]e
cc-by | creative commons attribution
cc-by | creativecommons org licen[cs]es by
cc-by-sa | cc by sa
cc-by-sa | creative commons attribution share ?alike
cc-by-sa | creativecommons org licen[cs]es by sa
cc-by-nc | cc by nc
cc-by-nc | creative commons attribution non ?commercial
cc-by-nc | creativecommons org licen[cs]es by nc
cc-by-nd | cc by nd
cc-by-nd | creative commons attribution no ?deriv(?:ative)?s
cc-by-nd | creativecommons org licen[cs]es by nd
cc-by-nc-sa | cc by nc sa
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike
cc-by-nc-sa | creativecommons org licen[cs]es by nc sa
cc-by-nc-nd | cc by nc nd
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-nd | creativecommons org licen[cs]es by nc nd
"""

#: Where an identifier is named: (priority, confidence, a word that is there, words before it, words after it).
PLACES = (
    (5, 1.0, "identifier", "spdx licen[cs]e identifier ", "(?: only| or later)?"),
    (4, 0.9, "under", "(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?", "(?: licen[cs]e)?"),
    (3, 0.8, "org", "(?:opensource|spdx|creativecommons|gnu|apache|mozilla) org licen[cs]es? ", ""),
)
#: Priority and confidence of a title, a short identifier with its version, a family, and a base phrase.
TITLE, SHORT, FAMILY, BASE = (4, 0.95), (2, 0.7), (1, 0.65), (0, 0.6)


@dataclass(frozen=True)
class Rule:
    """All ``keywords`` must be among a text's words before ``pattern`` is tried on them."""

    label: str
    priority: int
    confidence: float
    keywords: frozenset[str]
    pattern: re.Pattern


def spellings(pattern: str) -> list[str]:
    """Every text that a pattern of plain characters, ``[..]``, ``(?:..|..)`` and ``?`` matches."""

    def choices(at: int) -> tuple[list[str], int]:
        done, now = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, now, at = done + now, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choices(at + 3)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1 : end]), end
            else:
                part = [pattern[at]]
            at += 1
            if pattern.startswith("?", at):
                part, at = ["", *part], at + 1
            now = [a + b for a in now for b in part]
        return done + now, at

    return choices(0)[0]


def _rules(label: str, level: tuple[int, float], words: str) -> list[Rule]:
    """One rule for the pattern, or one for each spelling if these share nothing but numbers."""
    texts = spellings(words)
    common = frozenset.intersection(*(frozenset(text.split()) for text in texts))
    gates = [(common, words)] if any(not word.isdigit() for word in common) else [(frozenset(text.split()), text) for text in texts]
    return [Rule(label, *level, gate, re.compile(f"(?<![^ ]){text}(?![^ ])")) for gate, text in gates]


def license_rules() -> list[Rule]:
    """All rules: the base phrases first, then by descending priority in the order of the table."""
    rules = []
    for line in LICENSES.strip().splitlines():
        label, title, short = (part.strip() for part in line.split(" | "))
        named = short.split()
        rules += _rules(label, TITLE, title)
        for priority, confidence, word, before, after in PLACES:
            own = named[1:] if word == "org" and named[0] == "cc" else named
            rules += _rules(label, (priority, confidence), before + " ".join(own) + after)
        if len(named) > 1:
            rules += _rules(label, SHORT, short)
    for table, level in ((SIGNATURES, TITLE), (FAMILIES, FAMILY)):
        for line in table.strip().splitlines():
            label, pattern = line.split(" | ")
            rules += _rules(label, level, pattern)
    base = [rule for phrase, label in BASE_PHRASES.items() for rule in _rules(label, BASE, phrase)]
    return base + sorted(rules, key=lambda rule: -rule.priority)
