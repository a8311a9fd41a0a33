"""License detection by ordered signature rules.

Rules are regular expressions over a text's words.  A rule is only tried where its
keyword occurs.  Rules come in an order of priority, from explicit identifiers to
mere names, and a match that lies within a match of the same or a higher priority
is suppressed.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Label, keyword and name of each license.  Names are written as they look after
# normalisation: lower case, with one space between words and none for marks.
LICENSES = """
0bsd              | 0bsd         | 0bsd|bsd zero clause license
afl               | academic     | academic free license
agpl-3.0          | affero       | gnu affero general public license( version 3| v3)?( or later)?
agpl              | agpl         | agpl( 3 0| v3| 3)?
agpl-3.0          | agplv3       | (gnu )?agplv3
apache-1.1        | apache       | apache (software )?license (version )?1 1
apache-2.0        | apache       | apache( software)? (license )?(version |v)?2( 0)?
apache            | apache       | apache license
artistic-2.0      | artistic     | artistic license( version)?( 2 0)?
blueoak           | oak          | blue oak model license( 1 0 0)?
bsd-2-clause      | bsd          | (simplified|freebsd|2 clause|two clause) bsd( license)?|bsd 2 clause( license)?
bsd-3-clause      | bsd          | (new|modified|revised|3 clause|three clause) bsd( license)?|bsd 3 clause( license)?
bsd-4-clause      | bsd          | (original|4 clause|four clause) bsd( license)?|bsd 4 clause( license)?
bsd               | bsd          | bsd( style)? license
bsl-1.0           | boost        | boost software license( version)?( 1 0)?
busl-1.1          | business     | business source license( 1 1)?
cc0               | cc0          | cc0( 1 0)?( universal)?
cc0               | commons      | creative commons zero( 1 0)?( universal)?
cc-by             | cc           | cc by( [1-4] [05])?
cc-by-nc          | cc           | cc by nc( [1-4] [05])?
cc-by-nc-nd       | cc           | cc by nc nd( [1-4] [05])?
cc-by-nc-sa       | cc           | cc by nc sa( [1-4] [05])?
cc-by-nd          | cc           | cc by nd( [1-4] [05])?
cc-by-sa          | cc           | cc by sa( [1-4] [05])?
cc-by             | commons      | creative commons attribution( [1-4] [05])?( international| unported)?( license)?
cc-by-nc          | commons      | creative commons attribution non ?commercial( [1-4] [05])?( international)?( license)?
cc-by-nc-nd       | commons      | creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?( license)?
cc-by-nc-sa       | commons      | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( license)?
cc-by-nd          | commons      | creative commons attribution no ?deriv(ative)?s( [1-4] [05])?( international)?( license)?
cc-by-sa          | commons      | creative commons attribution share ?alike( [1-4] [05])?( international| unported)?( license)?
cddl              | distribution | common development and distribution license( 1 [01])?
cecill            | cecill       | cecill( free software)?( license)?
cpl-1.0           | common       | common public license( version)?( 1 0)?
ecl-2.0           | community    | educational community license( version)?( 2 0)?
elastic-2.0       | elastic      | elastic license( 2 0)?
epl-2.0           | eclipse      | eclipse public license( version| v)? 2( 0)?
epl               | eclipse      | eclipse public license
eupl              | union        | european union public licen[sc]e( 1 [12])?
gfdl              | documentation| gnu free documentation license( version)?( 1 [123])?
gpl-2.0           | gnu          | gnu general public license (version |v)?2( 0)?( or( any)? later)?
gpl-3.0           | gnu          | gnu general public license (version |v)?3( 0)?( or( any)? later)?
gpl               | gnu          | gnu general public license|gnu gpl
gpl-2.0           | gpl          | gpl ?(v|version )?2( 0)?( only| or later)?
gpl-3.0           | gpl          | gpl ?(v|version )?3( 0)?( only| or later)?
gpl               | gplv2        | gplv2
gpl               | gplv3        | gplv3
isc               | isc          | isc license
lgpl              | lesser       | gnu lesser general public license( version [23]( [01])?)?( or later)?
lgpl              | library      | gnu library general public license( version 2( 0)?)?
lgpl              | lgpl         | lgpl( ?v?[23]( [01])?)?
lgpl              | lgplv2       | (gnu )?lgplv2( 1)?
lgpl              | lgplv3       | (gnu )?lgplv3
lppl              | latex        | latex project public license
mit-0             | mit          | mit no attribution( license)?|mit 0
mit               | mit          | mit license
mpl-1.1           | mozilla      | mozilla public license (version )?1 1
mpl-2.0           | mozilla      | mozilla public license (version )?2( 0)?
mpl               | mozilla      | mozilla public license
ms-pl             | microsoft    | microsoft public license
ms-rl             | microsoft    | microsoft reciprocal license
ncsa              | ncsa         | (university of illinois )?ncsa( open source)? license
odbl              | database     | open (data commons open )?database license( 1 0)?
ofl-1.1           | font         | sil open font license( version)?( 1 1)?
openssl           | openssl      | openssl license
php               | php          | php license( version)?( 3 01)?
postgresql        | postgresql   | postgresql license
psf               | python       | python software foundation license( version 2)?
public-domain     | domain       | public domain dedication
sspl              | server       | server side public license( version)?( 1)?
upl               | universal    | universal permissive license( version)?( 1 0)?
vim               | vim          | vim license
w3c               | w3c          | w3c software( notice and)? license
wtfpl             | wtfpl        | wtfpl
x11               | x11          | x11 license
zlib              | zlib         | zlib( libpng)? license
zpl               | zope         | zope public license( 2 [01])?
"""

# Forms in which a license is stated, strongest first, with the confidence of a match.
FORMS = [
    (r"spdx license identifier (NAME)", 1.0),
    (r"(licen[sc]ed|released|distributed|published) under( the)?( terms of)?( the)? (NAME)", 0.95),
    (r"(subject to|governed by|covered by|available under|provided under)( the)?( terms of)?( the)? (NAME)", 0.9),
    (r"(NAME)", 0.6),
]

# Identifiers of the public SPDX list whose words are too short or too common to stand for a license by themselves.
# They count in the first two forms; the label is the identifier in lower case.
IDENTIFIERS = """
MIT ISC Zlib Unlicense X11 NCSA HPND ICU IJG FTL IPA FSFAP JSON Ruby Fair curl OpenSSL PostgreSQL Vim W3C Sleepycat SISSL
AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Apache-1.0 Artistic-1.0
BSD-1-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSL-1.0 BUSL-1.1 CAL-1.0 CATOSL-1.1 CDDL-1.0 CDDL-1.1 CDLA-Permissive-2.0
CECILL-2.1 CECILL-B CECILL-C CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CNRI-Python CPAL-1.0 CPL-1.0 CUA-OPL-1.0
ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 EPL-1.0 EPL-2.0 EUDatagrid Entessa Frameworx-1.0 GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0
ImageMagick Info-ZIP IPL-1.0 LPL-1.0 LPL-1.02 LPPL-1.3c LiLiQ-P-1.1 LiLiQ-R-1.1 Libpng MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL
MirOS Motosoto MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 NGPL NPL-1.0 NPL-1.1 NPOSL-3.0 NTP Naumen Nokia OCLC-2.0 ODC-By-1.0
ODbL-1.0 OFL-1.0 OFL-1.1 OGTSL OLDAP-2.8 OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01
PSF-2.0 PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 Python-2.0 QPL-1.0 RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL SPL-1.0
SSPL-1.0 SimPL-2.0 UCL-1.0 UPL-1.0 Unicode-3.0 Unicode-DFS-2016 VSL-1.0 Watcom-1.0 Xnet ZPL-2.0 ZPL-2.1 Zend-2.0
"""

# Sentences of license texts and file headers, which need not name the license: label, keyword, priority and words.
# Priority 1 is for sentences that only one license has, 2 for those that a family of licenses shares.
SENTENCES = """
mit          | mit            | 2 | (apache 2 0|bsd [23] clause|gpl [23] 0) (or|and) mit|mit licensed
unlicense    | unlicense      | 1 | refer to https? (www )?unlicense org
mit          | sublicense     | 1 | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
mit          | hereby         | 2 | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit          | substantial    | 2 | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit          | noninfringement| 2 | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
x11          | advertising    | 1 | shall not be used in advertising or otherwise to promote the sale use or other dealings in this software without prior written authorization
isc          | fee            | 1 | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd         | fee            | 2 | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
isc          | disclaims      | 2 | the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness
hpnd         | fee            | 1 | permission to use copy modify and distribute this software and its documentation for any purpose (and )?without fee is hereby granted
bsd          | redistribution | 2 | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd          | redistributions| 2 | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd          | redistributions| 2 | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd-3-clause | endorse        | 1 | neither the names? of .{1,120}? nor the names of (its|their|any) contributors may be used to endorse or promote products derived from this software
bsd-3-clause | endorse        | 1 | the names? of .{1,80}? may not be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising    | 1 | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd          | bsd            | 2 | use of this source code is governed by a bsd style license
apache-2.0   | apache         | 1 | you may not use this file except in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-2.0   | apache         | 1 | www apache org licenses license 2 0
apache       | asf            | 2 | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0   | sublicense     | 1 | copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work
apache-2.0   | royalty        | 1 | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-1.1   | apache         | 1 | this product includes software developed by the apache software foundation
gpl          | redistribute   | 2 | is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0      | gnu            | 1 | under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0      | gnu            | 1 | under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0      | gnu            | 1 | under the terms of the gnu general public license version 2( only)? as published by the free software foundation
gpl          | freedom        | 2 | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0      | copyleft       | 1 | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-3.0      | convey         | 2 | you may convey verbatim copies of the program s source code as you receive it
gpl-2.0      | verbatim       | 1 | you may copy and distribute verbatim copies of the program s source code as you receive it
lgpl         | lesser         | 1 | under the terms of the gnu lesser general public license as published by the free software foundation
lgpl         | library        | 1 | under the terms of the gnu library general public license as published by the free software foundation
lgpl         | library        | 1 | a work that uses the library
agpl-3.0     | affero         | 1 | under the terms of the gnu affero general public license as published by the free software foundation
agpl-3.0     | remotely       | 1 | must prominently offer all users interacting with it remotely through a computer network
gfdl         | invariant      | 1 | with no invariant sections no front cover texts and no back cover texts
mpl-2.0      | mozilla        | 1 | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0      | mpl            | 1 | if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1      | mozilla        | 1 | the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0      | incompatible   | 1 | this source code form is incompatible with secondary licenses
epl          | eclipse        | 1 | this program and the accompanying materials are made available under the terms of the eclipse public license
epl-2.0      | eclipse        | 1 | www eclipse org legal epl 2 0
epl          | recipient      | 2 | any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement
cddl         | distribution   | 1 | the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0      | machine        | 1 | unless such copies or derivative works are solely in the form of machine executable object code generated by a source language processor
zlib         | misrepresented | 1 | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib         | altered        | 1 | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib         | damages        | 2 | in no event will the authors be held liable for any damages arising from the use of this software
unlicense    | unencumbered   | 1 | this is free and unencumbered software released into the public domain
unlicense    | compile        | 1 | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl        | fuck           | 1 | you just do what the fuck you want to
cc0          | waives         | 1 | overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright
cc0          | publicdomain   | 1 | creativecommons org publicdomain zero 1 0
cc-by        | creativecommons| 1 | creativecommons org licenses by [1-4] [05]
cc-by-sa     | creativecommons| 1 | creativecommons org licenses by sa [1-4] [05]
cc-by-nc     | creativecommons| 1 | creativecommons org licenses by nc [1-4] [05]
cc-by-nd     | creativecommons| 1 | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa  | creativecommons| 1 | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd  | creativecommons| 1 | creativecommons org licenses by nc nd [1-4] [05]
ofl-1.1      | font           | 1 | the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
ofl-1.1      | font           | 1 | neither the font software nor any of its individual components in original or modified versions may be sold by itself
ncsa         | deal           | 1 | to deal with the software without restriction including without limitation the rights to use
openssl      | openssl        | 1 | this product includes software developed by the openssl project for use in the openssl toolkit
php          | php            | 1 | this product includes php software freely available from
psf          | psf            | 1 | psf hereby grants licensee a nonexclusive royalty free world wide license
postgresql   | paragraphs     | 1 | without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies
artistic-2.0 | permitted      | 1 | you are permitted to use the standard version and create and use modified versions for any purpose without restriction
busl-1.1     | licensor       | 1 | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic-2.0  | hosted         | 1 | you may not provide the software to third parties as a hosted or managed service
sspl         | service        | 1 | if you make the functionality of the program or a modified version available to third parties as a service
ms-pl        | reproduction   | 1 | the terms reproduce reproduction derivative works and distribution have the same meaning here as under u s copyright law
upl          | licensable     | 1 | any and all copyright rights owned or freely licensable by each licensor hereunder
vim          | vim            | 1 | there are no restrictions on distributing unmodified copies of vim
lppl         | latex          | 1 | this work may be distributed and or modified under the conditions of the latex project public license
public-domain| domain         | 2 | (has been|is hereby|is) (placed|released|dedicated) (in|into|to) the public domain
proprietary  | unauthorized   | 2 | unauthorized copying of this file via any medium is strictly prohibited
"""

# Phrases whose every place is counted, with the label each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\x01", "\x02"  # never in a normal form

MATCH = "struct<start: int, last: int, priority: int, label: string, score: double, phrase: boolean>"


RULE = "struct<keyword: string, pattern: string, label: string, priority: int, score: double, phrase: boolean>"
RULE_FIELDS = ("keyword", "pattern", "label", "priority", "score", "phrase")


def whole_words(pattern: str) -> str:
    return f"(?<= )({pattern})(?= )"


def signature_rules() -> list[tuple[str, str, str, int, float, bool]]:
    """(keyword, pattern, label, priority, score, phrase) of every rule: names and identifiers in their forms, sentences, then the phrases."""
    rows = [[part.strip() for part in line.split("|", 2)] for line in LICENSES.strip().splitlines()]
    rules = [
        (keyword, whole_words(form.replace("NAME", name)), label, priority, score, False)
        for priority, (form, score) in enumerate(FORMS)
        for label, keyword, name in rows
    ]
    for name in IDENTIFIERS.split():
        words = " ".join(re.findall("[a-z0-9]+", name.lower()))
        for priority, (form, score) in enumerate(FORMS[:2]):
            rules.append((words.split()[0], whole_words(form.replace("NAME", words)), name.lower(), priority, score, False))
    for line in SENTENCES.strip().splitlines():
        label, keyword, priority, words = [part.strip() for part in line.split("|", 3)]
        rules.append((keyword, whole_words(words), label, int(priority), FORMS[int(priority)][1], False))
    return rules + [(p.split()[0], whole_words(p), label, len(FORMS), 0.5, True) for p, label in PHRASES.items()]


def places(rule: Column, marked: Column) -> Column:
    """The first and last word of each match that is marked in a text, with what its rule says."""
    placed = F.transform(F.split(marked, " "), lambda word, i: F.struct((i - 1).alias("i"), word.alias("word")))
    starts = F.filter(placed, lambda w: F.startswith(w["word"], F.lit(START)))
    ends = F.filter(placed, lambda w: F.endswith(w["word"], F.lit(END)))
    said = [rule[name].alias(name) for name in ("priority", "label", "score", "phrase")]
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["i"].alias("start"), b["i"].alias("last"), *said))


def all_matches(text: Column, rules: Column) -> Column:
    """Where each rule matches in a normal form.  Matches are marked first and then found among the words."""
    marked = F.transform(
        rules,
        lambda rule: F.struct(
            rule.alias("rule"), F.regexp_replace(text, rule["pattern"], F.lit(f"{START}$0{END}")).alias("text")
        ),
    )
    hits = F.filter(marked, lambda m: F.contains(m["text"], F.lit(START)))
    return F.flatten(F.transform(hits, lambda m: places(m["rule"], m["text"])))


def outermost(matches: Column) -> Column:
    """Matches that lie within no other match of the same or a higher priority; of equal ones the first rule's stays.

    Matches are visited by start, longest first, so it is enough to know how far
    the earlier ones of each priority reach.
    """
    ordered = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["start"], -m["last"], m["priority"], m["label"], m.alias("match")))
    )
    levels = range(len(FORMS) + 1)
    nothing = F.struct(F.array(*[F.lit(-1) for _ in levels]).alias("reach"), F.array().cast(f"array<{MATCH}>").alias("kept"))

    def visit(state: Column, item: Column) -> Column:
        match = item["match"]
        inside = F.exists(
            F.slice(state["reach"], 1, match["priority"] + 1), lambda reach: reach >= match["last"]
        )
        reach = F.transform(
            state["reach"], lambda r, i: F.when(i == match["priority"], F.greatest(r, match["last"])).otherwise(r)
        )
        kept = F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(match)))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    return F.aggregate(ordered, nothing, visit, lambda state: state["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, all rule ``matches`` and those ``kept`` after suppression.

    Words are runs of letters and digits, with A-Z lowered, and numbered from 0.  A
    null or empty text has no words and no matches.  Rows are judged one by one, so
    repeated rows get equal results.  The new columns replace columns of the same
    name.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "matches", "kept")]
    rules = [dict(zip(RULE_FIELDS, rule, strict=True)) for rule in signature_rules()]
    table = F.from_json(F.lit(json.dumps(rules)), f"array<{RULE}>")
    keywords = F.array(*[F.lit(k) for k in sorted({rule["keyword"] for rule in rules})])
    none = F.array().cast(f"array<{MATCH}>")
    words = F.regexp_replace(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")), NOT_WORD, " ")
    scanned = (
        docs.withColumn("__words", words)
        .withColumn("__list", F.split(F.lower("__words"), " "))
        .withColumn("n_words", F.size("__list").cast("long") - 2)
        .withColumn("__hits", F.array_intersect("__list", keywords))
        .withColumn("__normal", F.when(F.size("__hits") > 0, F.translate("__words", UPPER, LOWER)))
    )
    tried = F.filter(table, lambda rule: F.array_contains(F.col("__hits"), rule["keyword"]))
    found = all_matches(F.col("__normal"), tried)
    matched = scanned.withColumn("matches", F.when(F.col("__normal").isNotNull(), found).otherwise(none))
    return matched.select(*columns, "n_words", "matches", outermost(F.col("matches")).alias("kept"))


def joined_labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, and where the four base phrases stand in it."""
    scanned = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined_labels(F.col("base")).alias("base_labels"),
        joined_labels(F.concat("base", "kept")).alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda m: m["score"])), F.lit(0.0)).alias("score"),
        F.size("kept").cast("long").alias("n_matches"),
    )
