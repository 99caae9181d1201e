"""License notices in whole texts, by ordered signature rules.

A text is reduced to its words, so that punctuation, line breaks and letter case never hide a
notice. Rules are regular expressions over these words, each with a keyword that must occur before
the expression runs, a label and a priority. Detections overlap often ("gnu lesser general public
license version 3" holds a shorter notice, too): one that lies within another of higher priority, or
within a longer one of the same priority, is suppressed.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from empcast.session import read_table

# Notices that every report counts: the words that stand one after another, and the label.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licenses as: label; keyword; names as expressions over words; versions; short identifiers.
LICENSES = """
gpl; gnu; gnu general public licen[sc]e|gnu gpl; 1 2 3; gpl
lgpl; gnu; gnu (?:lesser|library) general public licen[sc]e|gnu lgpl; 2 2.1 3; lgpl
agpl; affero; (?:gnu )?affero general public licen[sc]e|gnu agpl; 1 3; agpl
gfdl; gnu; gnu free documentation licen[sc]e|gnu fdl; 1.1 1.2 1.3; gfdl
apache; apache; apache (?:software )?licen[sc]e; 1 1.1 2; apache
mit; mit; mit licen[sc]e|mit x11 licen[sc]e|x11 mit licen[sc]e; ; mit
x11; x11; x11 licen[sc]e; ; x11
isc; isc; isc licen[sc]e|internet systems consortium licen[sc]e; ; isc
bsd-2-clause; bsd; (?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e|bsd 2 clause; ; bsd 2
bsd-3-clause; bsd; (?:new|modified|revised|3 clause|three clause) bsd licen[sc]e|bsd 3 clause; ; bsd 3
bsd-4-clause; bsd; (?:original|old|4 clause|four clause) bsd licen[sc]e|bsd 4 clause; ; bsd 4
bsd; bsd; bsd licen[sc]e|bsd style licen[sc]e|berkeley software distribution licen[sc]e; ; bsd
0bsd; bsd; zero clause bsd|bsd zero clause; ; 0bsd
mpl; mozilla; mozilla public licen[sc]e; 1 1.1 2; mpl
epl; eclipse; eclipse public licen[sc]e; 1 2; epl
edl; eclipse; eclipse distribution licen[sc]e; 1; edl
cddl; distribution; common development and distribution licen[sc]e; 1 1.1; cddl
cpl; common; common public licen[sc]e; 0.5 1; cpl
ipl; ibm; ibm public licen[sc]e; 1; ipl
eupl; european; european union public licen[sc]e; 1 1.1 1.2; eupl
cecill; cecill; cecill (?:free software )?licen[sc]e(?: agreement)?; 1 1.1 2 2.1; cecill
artistic; artistic; artistic licen[sc]e; 1 2; artistic
afl; academic; academic free licen[sc]e; 1.1 1.2 2 2.1 3; afl
osl; open; open software licen[sc]e; 1 1.1 2 2.1 3; osl
ofl; sil; sil open font licen[sc]e; 1 1.1; ofl
bsl; boost; boost software licen[sc]e; 1; bsl
busl; business; business source licen[sc]e; 1 1.1; busl
elastic; elastic; elastic licen[sc]e; 1 2; elastic
sspl; server; server side public licen[sc]e; 1; sspl
psf; python; python software foundation licen[sc]e|psf licen[sc]e; 2; psf
python; python; python licen[sc]e; 2; python
ruby; ruby; ruby licen[sc]e; ; ruby
php; php; php licen[sc]e; 3 3.01; php
zope; zope; zope public licen[sc]e; 1.1 2 2.1; zpl
zlib; zlib; zlib licen[sc]e|zlib libpng licen[sc]e; ; zlib
libpng; libpng; libpng licen[sc]e|png reference library licen[sc]e; 2; libpng
unlicense; unlicense; (?:the )?unlicense; ; unlicense
wtfpl; what; do what the fuck you want to public licen[sc]e; 1 2; wtfpl
postgresql; postgresql; postgresql licen[sc]e; ; postgresql
openssl; openssl; openssl licen[sc]e; ; openssl
openldap; openldap; openldap public licen[sc]e; 2.7 2.8; oldap
curl; curl; curl licen[sc]e; ; curl
ncsa; ncsa; (?:university of illinois )?ncsa open source licen[sc]e; ; ncsa
ms-pl; microsoft; microsoft public licen[sc]e; ; ms pl
ms-rl; microsoft; microsoft reciprocal licen[sc]e; ; ms rl
apsl; apple; apple public source licen[sc]e; 1 1.1 1.2 2; apsl
npl; netscape; netscape public licen[sc]e; 1 1.1; npl
qpl; public; q public licen[sc]e|qt public licen[sc]e; 1; qpl
sleepycat; sleepycat; sleepycat licen[sc]e; ; sleepycat
w3c; w3c; w3c (?:software|document) (?:notice and )?licen[sc]e; ; w3c
vim; vim; vim licen[sc]e; ; vim
tcl; tcl; tcl tk licen[sc]e|tcl licen[sc]e; ; tcl
ecl; educational; educational community licen[sc]e; 1 2; ecl
upl; universal; universal permissive licen[sc]e; 1; upl
mulan; mulan; mulan permissive software licen[sc]e; 1 2; mulanpsl
odbl; database; open (?:data commons open )?database licen[sc]e; 1; odbl
odc-by; commons; open data commons attribution licen[sc]e; 1; odc by
pddl; public; public domain dedication and licen[sc]e; 1; pddl
cdla-permissive; community; community data licen[sc]e agreement permissive; 1 2; cdla permissive
cdla-sharing; community; community data licen[sc]e agreement sharing; 1; cdla sharing
ogl-uk; government; open government licen[sc]e; 1 2 3; ogl uk
openrail; openrail; (?:bigscience |creativeml )?openrail(?: m)?(?: licen[sc]e)?; ; openrail
cc0; creative; creative commons zero; 1; cc0
cc-by; creative; creative commons attribution; 1 2 2.5 3 4; cc by
cc-by-sa; creative; creative commons attribution share ?alike; 1 2 2.5 3 4; cc by sa
cc-by-nd; creative; creative commons attribution no ?deriv(?:s|atives); 1 2 2.5 3 4; cc by nd
cc-by-nc; creative; creative commons attribution non ?commercial; 1 2 2.5 3 4; cc by nc
cc-by-nc-sa; creative; creative commons attribution non ?commercial share ?alike; 1 2 2.5 3 4; cc by nc sa
cc-by-nc-nd; creative; creative commons attribution non ?commercial no ?deriv(?:s|atives); 1 2 2.5 3 4; cc by nc nd
"""

# Notices that name no license: label; keyword; expression.
PHRASES = """
mit; permission; permission is hereby granted free of charge to any person obtaining a copy
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
isc; permission; permission to use copy modify and or distribute this software for any purpose
apache; apache; licensed under the apache licen[sc]e
public-domain; public; (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
all-rights-reserved; rights; all rights reserved
proprietary; proprietary; (?:this|the) (?:software|document|material) is (?:confidential and )?proprietary
copyright; copyright; copyright (?:c )?(?:19|20)[0-9][0-9]
see-license; license; see (?:the )?license(?: txt| md)? (?:file )?for (?:details|more information|terms)
"""


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


def _rule(label: str, keyword: str, pattern: str, priority: int, confidence: float) -> Rule:
    return Rule(label, f" {keyword}".encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()), priority, confidence)


@functools.cache
def rules() -> tuple[Rule, ...]:
    """All rules, those of higher priority first.

    Each license gives, from most to least telling: its name with a version, a short identifier with
    a version, its plain name, and an identifier that follows "licensed under" or "spdx".
    """
    found = []
    for line in LICENSES.strip().splitlines():
        label, keyword, name, versions, said = line.split("; ")
        first = said.split()[0]
        for version in versions.split():
            words = version.replace(".", " ") + ("" if "." in version else "(?: 0)?")
            full = f"{label}-{version if '.' in version else version + '.0'}"
            found.append(_rule(full, keyword, rf"(?:{name})(?: international| unported)?,?(?: version| v)? v?{words}"
                                              "(?: international| unported| or later| only)?", 4, 0.99))
            found.append(_rule(full, first, rf"{said} v?{words}(?: or later| only)?", 3, 0.9))
        found.append(_rule(label, keyword, name, 2, 0.9))
        found.append(_rule(label, first, rf"(?:licen[sc]ed? (?:under )?(?:the )?|spdx license identifier ){said}", 2, 0.8))
    for line in PHRASES.strip().splitlines():
        label, keyword, pattern = line.split("; ")
        found.append(_rule(label, keyword, pattern, 1, 0.7 if label in ("mit", "bsd", "isc", "apache") else 0.4))
    return tuple(sorted(found, key=lambda r: -r.priority))


# Lower-cases A-Z and turns every ASCII character that is in no word into a space.
_WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                    for b in range(256))
_BASE = {label: re.compile(f"(?<= ){phrase}(?= )".encode()) for phrase, label in BASE.items()}


@functools.cache
def _keywords() -> re.Pattern[bytes]:
    words = {r.keyword for r in rules()} | {b" " + p.split()[0].encode() for p in BASE}
    return re.compile(b" (?:" + b"|".join(re.escape(w[1:]) for w in sorted(words, reverse=True)) + b")")


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """Surviving ``(start, end, rule)`` in a text that is already reduced to words between spaces."""
    seen = set(_keywords().findall(words))
    found = [(m.start(), m.end(), r) for r in rules() if r.keyword in seen for m in r.pattern.finditer(words)]
    kept, reach = [], {}
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority)):
        if all(end > e for p, e in reach.items() if p >= rule.priority):
            kept.append((start, end, rule))
            reach[rule.priority] = end
    return kept


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, base notices with their first and last word, base labels, all labels and score."""
    parts = text.translate(_WORD_BYTES).split()
    words = b" " + b" ".join(parts) + b" "
    if not _keywords().search(words):
        return len(parts), 0, None, None, "", "", 0.0
    at = {label: [m.start() for m in p.finditer(words)] for label, p in _BASE.items()}
    places = [x for xs in at.values() for x in xs]
    base = {label for label, xs in at.items() if xs}
    found = detections(words)
    doubt = 1.0
    for confidence in {r.label: r.confidence for _, _, r in found}.values():
        doubt *= 1 - confidence
    first, last = ((words.count(b" ", 0, x) - 1 for x in (min(places), max(places))) if places else (None, None))
    return (len(parts), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | {r.label for _, _, r in found})), max(1 - doubt, 0.9 * bool(base)))


_FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()),
    StructField("last_word", LongType()), StructField("base_labels", StringType()),
    StructField("labels", StringType()), StructField("score", DoubleType())])
_KINDS = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]


@F.arrow_udf(_FOUND)
def license_notices(text: pa.Array) -> pa.Array:
    """``scan`` of a column; a null text counts as empty."""
    rows = [scan(t) for t in pc.fill_null(text.cast(pa.binary()), b"").to_pylist()]
    columns = zip(*rows) if rows else [()] * len(_KINDS)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, _KINDS)], _FOUND.names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every row of ``docs``, from ``doc_id`` and the whole ``text``.

    ``n_base`` counts the places of base notices and ``labels`` holds those of all surviving rules,
    too. Null and empty texts have no words and no labels; repeated rows stay; other columns are not
    read.
    """
    found = docs.select("doc_id", license_notices(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.*")


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
