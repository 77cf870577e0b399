"""License statements in texts, by ordered signature rules.

Each license has signatures for its tag, its address, a notice that grants it
and its mere name.  Statements that name no license, such as "All rights
reserved", and typical sentences of license bodies have signatures of their own.
A rule runs only on passages that hold its keyword, which every match of it
holds, and only passages with a general license word are looked at.  Where detections
overlap, one that lies inside another is dropped; of equal places the rule of
higher priority stays.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.spans import count_words, let, match_spans
from linewise.sources.tables import read_table

#: Licenses: label | keyword | SPDX identifiers | address | names.  The last
#: three are regular expressions; a space stands for white space or hyphens.
#: Every name holds the keyword.
LICENSES = r"""
mit | mit | MIT(-0)? | opensource\.org/licenses?/mit | (the )?MIT(/X11)?
apache | apache | Apache-[12]\.[01] | apache\.org/licenses | (the )?Apache( software)?( license)?,? (version )?[12](\.[01])?|(the )?Apache( software)?
gpl | general public | GPL-[123]\.0(-only|-or-later|\+)? | gnu\.org/(licenses/gpl|copyleft) | (the )?(GNU )?general public license,? (version|v) ?[123]|(the )?(GNU )?general public
gpl | gpl | GPL-[123]\.0(-only|-or-later|\+)? | opensource\.org/licenses?/gpl | (the )?(GNU )?GPL(,? ?v(ersion)? ?[123]|[123])?
lgpl | lesser general | LGPL-[23]\.[01](-only|-or-later|\+)? | gnu\.org/licenses/lgpl | (the )?(GNU )?lesser general public
lgpl | lgpl | LGPL-[23]\.[01](-only|-or-later|\+)? | opensource\.org/licenses?/lgpl | (the )?(GNU )?LGPL(,? ?v(ersion)? ?[23](\.1)?)?
agpl | affero | AGPL-[13]\.0(-only|-or-later|\+)? | gnu\.org/licenses/agpl | (the )?(GNU )?affero general public
agpl | agpl | AGPL-[13]\.0(-only|-or-later|\+)? | opensource\.org/licenses?/agpl | (the )?(GNU )?AGPL(,? ?v?3)?
gfdl | free documentation | GFDL-1\.[123](-only|-or-later)? | gnu\.org/licenses/fdl | (the )?(GNU )?free documentation
bsd | bsd | (0|[1234])?-?BSD(-[1234]-clause|-Source-Code)?(-\w+)? | opensource\.org/licenses?/bsd | (the )?((new|simplified|revised|modified|[1234] clause) )?BSD
mpl | mozilla | MPL-[12]\.[01] | mozilla\.org/(en-US/)?MPL | (the )?mozilla public( license,? (version )?[12]\.[01])?
isc | isc | ISC | opensource\.org/licenses?/isc | (the )?ISC
unlicense | unlicense | Unlicense | unlicense\.org | (the )?unlicense
zlib | zlib | Zlib | zlib\.net/zlib_license | (the )?zlib(/libpng)?
boost | boost | BSL-1\.0 | boost\.org/LICENSE | (the )?boost software
epl | eclipse | EPL-[12]\.0 | eclipse\.org/legal/epl | (the )?eclipse public( license,? (version |v)?[12]\.0)?
eupl | european union public | EUPL-1\.[012] | joinup\.ec\.europa\.eu/.{0,60}eupl | (the )?european union public
cddl | common development | CDDL-1\.[01] | opensource\.org/licenses?/cddl | (the )?common development and distribution
artistic | artistic | Artistic-[12]\.0(-Perl)? | perlfoundation\.org/artistic | (the )?artistic( license,? (version )?[12]\.0)?
wtfpl | wtfpl | WTFPL | wtfpl\.net | (the )?WTFPL
postgresql | postgresql | PostgreSQL | postgresql\.org/about/licen[cs]e | (the )?PostgreSQL
python | python | (PSF|Python)-2\.0 | python\.org/.{0,40}license | (the )?python software foundation
php | php | PHP-3\.0[01]? | php\.net/license | (the )?PHP
ruby | ruby | Ruby | ruby-lang\.org/.{0,20}license | (the )?ruby
ofl | open font | OFL-1\.[01] | scripts\.sil\.org/OFL | (the )?(SIL )?open font
odbl | open database | ODbL-1\.0 | opendatacommons\.org/licenses/odbl | (the )?open (data commons open )?database
odc-by | open data commons | ODC-By-1\.0 | opendatacommons\.org/licenses/by | (the )?open data commons attribution
ms-pl | microsoft | MS-PL | opensource\.org/licenses?/ms-pl | (the )?microsoft public
ncsa | ncsa | NCSA | opensource\.org/licenses?/ncsa | (the )?(university of illinois/)?NCSA( open source)?
sspl | server side public | SSPL-1\.0 | mongodb\.com/.{0,40}server-side-public | (the )?server side public
busl | business source | BUSL-1\.1 | mariadb\.com/bsl | (the )?business source
elastic | elastic | Elastic-2\.0 | elastic\.co/licensing | (the )?elastic( license,? (version |v)?2(\.0)?)?
openrail | rail | (creativeml|bigscience)-openrail(-m|\+\+)? | licenses\.ai | (the )?(\w+ )?open ?RAIL( M|\+\+)?
llama | llama | llama[23](\.\d)? | llama\.com/.{0,30}license | (the )?llama( ?[23](\.\d)?)? community
cc0 | cc0 | CC0-1\.0 | creativecommons\.org/publicdomain/zero | CC0( 1\.0( universal)?)?
cc-by | cc by | CC-BY-[1234]\.[05] | creativecommons\.org/licenses/by/ | CC BY( [1234]\.[05])?
cc-by-sa | cc by | CC-BY-SA-[1234]\.[05] | creativecommons\.org/licenses/by-sa | CC BY SA( [1234]\.[05])?
cc-by-nc | cc by | CC-BY-NC-[1234]\.[05] | creativecommons\.org/licenses/by-nc/ | CC BY NC( [1234]\.[05])?
cc-by-nd | cc by | CC-BY-ND-[1234]\.[05] | creativecommons\.org/licenses/by-nd | CC BY ND( [1234]\.[05])?
cc-by-nc-sa | cc by | CC-BY-NC-SA-[1234]\.[05] | creativecommons\.org/licenses/by-nc-sa | CC BY NC SA( [1234]\.[05])?
cc-by-nc-nd | cc by | CC-BY-NC-ND-[1234]\.[05] | creativecommons\.org/licenses/by-nc-nd | CC BY NC ND( [1234]\.[05])?
cc-by | creative commons | CC-BY-[1234]\.[05]-\w+ | creativecommons\.org/licenses/by\b | (a |the )?creative commons attribution( [1234]\.[05])?( international)?
cc-by-sa | alike | CC-BY-SA-[1234]\.[05]-\w+ | creativecommons\.org/licenses/sa | (a |the )?creative commons attribution share ?alike
cc-by-nc | commercial | CC-NC-[12]\.0 | creativecommons\.org/licenses/nc | (a |the )?creative commons attribution non ?commercial
public-domain | public domain | (CC-)?PDD[LC](-1\.0)? | creativecommons\.org/publicdomain/mark | (the )?public domain
proprietary | proprietary | LicenseRef-(Proprietary|Commercial|Scancode-proprietary\S{0,40}) | /proprietary-licen[sc]e | (a |this )?(confidential and )?proprietary( and confidential)?( software)?
"""

#: Statements that need no license name, and sentences of license bodies:
#: label | confidence | text.  A space also stands for the marks of a comment
#: that the text is wrapped in.
STATEMENTS = r"""
proprietary | 0.6 | all rights reserved(?!\W{0,40}(redistribution and use|permission (is|to)|licen[sc]ed under|(this|the) \w+ (is|are) (free|licen[sc]ed|released|distributed)))
proprietary | 0.8 | unauthori[sz]ed copying of this \w+,? via any medium,? is strictly prohibited
proprietary | 0.7 | no part of this \w+ may be reproduced
proprietary | 0.7 | proprietary and confidential
proprietary | 0.7 | confidential and proprietary
public-domain | 0.6 | (?<!not\x20in\x20the\x20)public domain
mit | 0.9 | permission is hereby granted, free of charge(?!,? to any person or organi[sz]ation)(?![^.]{0,200}deal with the software)
mit | 0.8 | the above copyright notice and this permission notice shall be included in all copies
ncsa | 0.9 | permission is hereby granted, free of charge,? to any person obtaining a copy[^.]{0,120}deal with the software
boost | 0.9 | permission is hereby granted, free of charge,? to any person or organi[sz]ation
isc | 0.9 | permission to use, copy, modify,? and(/or)? distribute this software for any purpose with or without fee
postgresql | 0.9 | permission to use, copy, modify,? and distribute this software and its documentation for any purpose,? without fee,? and without a written agreement
bsd | 0.9 | redistribution and use in source and binary forms
bsd | 0.8 | redistributions (of source code must retain|in binary form must reproduce) the above copyright notice
bsd | 0.8 | neither the name of [^.]{1,90} nor the names of its contributors
zlib | 0.9 | altered source versions must be plainly marked as such
zlib | 0.8 | the origin of this software must not be misrepresented
apache | 0.9 | each contributor hereby grants to you a perpetual, worldwide, non-exclusive
apache | 0.8 | unless required by applicable law or agreed to in writing, software distributed under the license
gpl | 0.8 | the act of running the program is not restricted
lgpl | 0.8 | running a program using the library is not restricted
agpl | 0.9 | your modified version must prominently offer all users interacting with it remotely
mpl | 0.9 | covered software is provided under this license on an .?as is.? basis
epl | 0.8 | each contributor hereby grants recipient a non-exclusive, worldwide, royalty-free copyright license
unlicense | 0.9 | this is free and unencumbered software released into the public domain
unlicense | 0.9 | anyone is free to copy, modify, publish, use, compile, sell, or distribute this software
wtfpl | 0.9 | you just do what the f\S{1,4} you want to
cc0 | 0.9 | affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives
ofl | 0.9 | the font software, modified or unmodified, in part or in whole, must be distributed entirely under this license
python | 0.9 | PSF hereby grants licensee a nonexclusive, royalty-free, world-wide license
php | 0.8 | this product includes PHP software, freely available from
ms-pl | 0.8 | if you bring a patent claim against any contributor over patents that you claim are infringed by the software
sspl | 0.9 | make the functionality of the program or a modified version available to third parties as a service
busl | 0.9 | make non-production use of the licensed work
elastic | 0.9 | you may not provide the software to third parties as a hosted or managed service
"""

#: Forms of a signature, in order of priority: what surrounds the identifier
#: (i), address (a) or name (n), and how sure a match is.
FORMS = (
    (r"SPDX-License-Identifier:\s{{0,9}}(?:{i})(?![\w-]|\.\w)", 1.0),
    (r"(?:https?://)?(?:www\.)?(?:{a})[^\s<>\"']{{0,80}}", 0.95),
    (r"(?:licen[sc]ed|released|distributed|published|provided|available|covered) (?:under|by|to you under) "
     r"(?:the )?(?:terms of )?(?:{n})(?: licen[sc]e)?(?!\w)(?:,? (?:version |v)?\d(?:\.\d)?)?", 0.9),
    (r"(?<!\w)(?:{n}) licen[sc]e(?!\w)", 0.8),
    (r"licen[sc]e[\"']? ?:\s{{0,9}}[\"']?(?:{n})(?!\w)", 0.8),
    (r"licen[sc]e[\"']? ?:\s{{0,9}}[\"']?(?:{i})(?![\w-]|\.\w)", 0.8),
)
#: Every passage with a signature holds at least one of these, in any case.
GENERAL = (
    "licens licenc spdx commons copyleft reserved domain gpl cc0 :// www. .org/ .com/ .net/ wtfpl proprietary prohibited "
    "reproduced permission redistribution contributor altered misrepresented restricted remotely anyone affirmer "
    "freely patent functionality hosted"
).split() + ["cc by", "cc-by", "do what"]

PASSAGE = 2000
#: Letters that a rule's word of open length may have at a passage's border.
OPEN_WORD = 100

#: What separates words: all of ASCII but letters and digits.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def _phrase(words: str) -> str:
    return rf"(?<=^|[{BETWEEN}])" + words.replace(" ", f"[{BETWEEN}]++") + rf"(?=$|[{BETWEEN}])"


def _fixed_part(pattern: str, apart: str = "") -> str:
    """The longest run of plain characters that every match of ``pattern`` holds, in lower case.

    Characters of ``apart`` end a run too.
    """
    cut = re.sub(r"\\x..|\\.|\[[^]]*\]", "\0", pattern)
    while (inner := re.sub(r"\([^()]*\)", "\0", cut)) != cut:
        cut = inner
    if "|" in cut:
        return ""
    runs = re.split(rf"\{{[^}}]*\}}|.[?*]|[\0.+^${apart}]", cut)
    return max(runs, key=len).lower().replace("-", " ").strip()


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """Every rule: label, keyword, pattern, priority (0 first) and confidence."""
    rules = []
    for line in LICENSES.strip().splitlines():
        label, keyword, identifier, address, name = (x.strip() for x in line.split(" | ", 4))
        for priority, (form, confidence) in enumerate(FORMS):
            pattern = form.format(i=identifier, a=address, n=name)
            pattern = pattern.replace(" ?", r"[\s-]{0,9}").replace(" ", r"[\s-]{1,9}")
            # A tag or an address need not hold the keyword of the name.
            part = identifier if "{i}" in form else address if "{a}" in form else None
            key = _fixed_part(part) if part and "{n}" not in form else keyword
            rules.append((label, key, f"(?i){pattern}", priority, confidence))
    for line in STATEMENTS.strip().splitlines():
        label, confidence, text = (x.strip() for x in line.split(" | ", 2))
        pattern = text.replace(" ", r"[\s*#/;-]{1,12}")
        key = _fixed_part(text, apart=r"\s,-")
        rules.append((label, key, rf"(?i)(?<!\w)(?:{pattern})(?!\w)", len(FORMS), float(confidence)))
    return rules


def longest_match(pattern: str) -> int:
    """At least as many characters as a match of a rule's pattern can have.

    A plain character matches one, and a repeated one as often as its largest count.
    """
    return len(pattern) + sum(map(int, re.findall(r"\{\d+,(\d+)\}", pattern))) + OPEN_WORD * pattern.count(r"\w+")


def _holds_general(text: Column) -> Column:
    return let(
        F.lower(text), lambda t: reduce(or_, (F.contains(t, F.lit(word)) for word in GENERAL))
    )


def _rule_table() -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"),
                F.lit(priority).alias("priority"),
                F.lit(confidence).alias("confidence"),
            )
            for label, keyword, pattern, priority, confidence in signature_rules()
        )
    )


def _detections(passage: Column, rules: Column) -> Column:
    """Matches of the rules whose keyword the passage holds, none inside another."""

    def matches(rule: Column) -> Column:
        return F.transform(
            match_spans(passage, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"),
                s["end"].alias("end"),
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
                rule["confidence"].alias("confidence"),
            ),
        )

    def covers(a: Column, b: Column) -> Column:
        same = (a["start"] == b["start"]) & (a["end"] == b["end"])
        return (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & (~same | (a["priority"] < b["priority"]))

    plain = F.regexp_replace(F.lower(passage), r"[\s-]+", " ")
    fit = let(plain, lambda p: F.filter(rules, lambda r: F.contains(p, r["keyword"])))
    return let(
        F.array_distinct(F.flatten(F.transform(fit, matches))),
        lambda found: F.filter(found, lambda b: ~F.exists(found, lambda a: covers(a, b))),
    )


def license_detections(text: Column) -> Column:
    """License statements of a text, by place: array<struct<start, end, label, priority, confidence>>."""
    rules = _rule_table()
    # Passages reach into their neighbours as far as a match can.
    reach = F.lit(max(longest_match(pattern) for _, _, pattern, _, _ in signature_rules()))

    def detect(passages: Column) -> Column:
        def one(passage: Column, i: Column) -> Column:
            before = F.coalesce(F.right(F.get(passages, i - 1), reach), F.lit(""))
            after = F.coalesce(F.left(F.get(passages, i + 1), reach), F.lit(""))
            own = F.length(before)

            def placed(found: Column) -> Column:
                kept = F.filter(found, lambda d: (d["start"] >= own) & (d["start"] < own + F.length(passage)))
                shift = i * PASSAGE - own
                return F.transform(
                    kept,
                    lambda d: d.withField("start", d["start"] + shift).withField("end", d["end"] + shift),
                )

            return let(
                F.concat(before, passage, after),
                lambda p: F.when(_holds_general(p), let(_detections(p, rules), placed)),
            )

        return F.array_sort(F.flatten(F.array_compact(F.transform(passages, one))))

    passages = F.regexp_extract_all(text, F.lit(rf"[\s\S]{{1,{PASSAGE}}}"), F.lit(0))
    none = F.array().cast("array<struct<start:bigint,end:bigint,label:string,priority:int,confidence:double>>")
    return F.when(_holds_general(text), let(passages, detect)).otherwise(none)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every document of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id; n_words; n_base, the places of the
    plain phrases in ``PHRASES``, with the words at which the first and last
    start (null without any); base_labels, those phrases' labels; labels, with
    the labels of ``detections`` added; score, the confidence of the surest
    one, 1 for a plain phrase, else 0; and the detections themselves.  Null
    and empty texts have no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    any_phrase = "(?i)" + "|".join(map(_phrase, PHRASES.values()))

    def words(part: Column) -> Column:
        return count_words(part, BETWEEN)

    none = F.array().cast("array<string>")
    places = F.when(
        F.contains(F.lower("text"), F.lit("license")),
        F.regexp_extract_all("text", F.lit(any_phrase), F.lit(0)),
    ).otherwise(none)
    labels = F.array_compact(
        F.array(*(F.when(F.col("text").rlike(f"(?i){_phrase(p)}"), F.lit(label)) for label, p in PHRASES.items()))
    )
    some = F.size("places") > 0
    gaps = F.split("text", any_phrase, -1)
    scanned = (
        docs.select("doc_id", text.alias("text"))
        .withColumn("n_words", words(F.col("text")))
        .withColumn("places", places)
        .withColumn("first_word", F.when(some, words(F.get(gaps, F.lit(0)))))
        .withColumn(
            "last_word",
            F.when(
                some,
                F.col("n_words") - words(F.element_at(gaps, -1)) - words(F.element_at("places", -1)),
            ),
        )
        .withColumn("base", F.when(some, labels).otherwise(none))
        .withColumn("detections", license_detections(F.col("text")))
    )
    surest = F.array_max(F.transform("detections", lambda d: d["confidence"]))
    every = F.array_union("base", F.transform("detections", lambda d: d["label"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce(surest, F.lit(0.0))).alias("score"),
        "detections",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements of the documents table."""
    return scan_licenses(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
