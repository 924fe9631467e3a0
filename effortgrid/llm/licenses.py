"""License detection by ordered signature rules.

A text is reduced to lower-case words with single spaces.  Keywords decide which
rules are tried on it at all.  Each rule is a regular expression with a label
and a priority; a match inside a longer match of the same or a higher priority
is suppressed, so that "GNU Lesser General Public License" does not also count
as a bare "General Public License".

All work is done by DataFrame functions, row by row and without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label, keyword that every match with the spaces around it contains, name as a regular expression over words, SPDX identifier as words.
LICENSES = [
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd) license", r"0bsd"),
    ("afl-3", "academic free", r"academic free license(?: (?:v|version))? 3(?: 0)?", r"afl 3 0"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: (?:v|v3|version 3|version))?(?: 3)?(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("agpl-1", "affero", r"affero general public license(?: (?:v|version))? ?1(?: 0)?", r"agpl 1 0(?: only| or later)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?v?3(?: 0)?", r"agplv3"),
    ("apache-1", "apache", r"apache (?:software )?license(?: (?:v|version))? ?1(?: 0)?", r"apache 1 0"),
    ("apache-2", "apache 2", r"apache 2(?: 0)?", r"apache 2"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version)? 1 1", r"apache 1 1"),
    ("apache-2", "apache", r"apache (?:software )?license(?: (?:v2|v|version))?(?: 2)?(?: 0)?", r"apache 2 0"),
    ("artistic-1", "artistic", r"(?:perl )?artistic license(?: (?:v|version))? ?1(?: 0)?", r"artistic 1 0"),
    ("artistic-2", "artistic", r"(?:perl )?artistic license(?: version)?(?: 2)?(?: 0)?", r"artistic 2 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd license|bsd (?:2|two) clause(?: license)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd license|bsd (?:3|three) clause(?: license)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd license|bsd (?:4|four) clause(?: license)?", r"bsd 4 clause"),
    ("bsd", "bsd", r"bsd(?: style)? license", r"bsd"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted", r"bsd style"),
    ("bsl-1", "boost", r"boost software license(?: version)?(?: 1)?(?: 0)?", r"bsl 1 0"),
    ("busl-1.1", "business source", r"business source license(?: (?:v|version))?(?: 1 1)?", r"busl 1 1"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cc0", "creative commons", r"creative commons(?: cc0| zero)(?: 1 0)?(?: universal)?", r"cc zero"),
    ("cc-by", "cc by", r"cc by(?! (?:nc|nd|sa))(?: [1-4] [05])?", r"cc by [1-4] [05]"),
    ("cc-by", "creative commons", r"creative commons attribution(?! (?:non|no|share))(?: [1-4] [05])?(?: international| unported| generic)?(?: license)?", r"cc by"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?", r"cc by sa [1-4] [05]"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?", r"cc by sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?", r"cc by nd [1-4] [05]"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?(?: international| unported)?(?: license)?", r"cc by nd"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:sa|nd))(?: [1-4] [05])?", r"cc by nc [1-4] [05]"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?! (?:share|no))(?: [1-4] [05])?(?: international| unported)?(?: license)?", r"cc by nc"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: license)?", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?(?: license)?", r"cc by nc nd"),
    ("cddl-1", "common development", r"common development and distribution license(?: version)?(?: 1)?(?: [01])?", r"cddl 1 [01]"),
    ("cecill-2", "cecill", r"cecill(?: free software license agreement| license)?(?: v?2)?(?: [01])?", r"cecill 2 [01]"),
    ("cpal-1", "common public attribution", r"common public attribution license(?: version)?(?: 1 0)?", r"cpal 1 0"),
    ("cpl-1", "common public license", r"common public license(?: version)?(?: 1 0)?", r"cpl 1 0"),
    ("ecl-2", "educational community", r"educational community license(?: version)?(?: 2 0)?", r"ecl 2 0"),
    ("elastic-2", "elastic license", r"elastic license(?: (?:v2|version 2))?(?: 2)?(?: 0)?", r"elastic 2 0"),
    ("epl-1", "eclipse", r"eclipse public license(?: (?:v|version))? 1 0", r"epl 1 0"),
    ("epl-2", "eclipse", r"eclipse public license(?: (?:v|version))?(?: 2 0)?", r"epl 2 0"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: (?:v|version))?(?: 1 2)?", r"eupl 1 2"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [1-3])?", r"gfdl 1 [1-3](?: only| or later)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public license(?: (?:v|version))? ?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public license(?: (?:v|version))? ?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl", "general public", r"(?:gnu )?general public license", r"gpl"),
    ("gpl-2", "gpl", r"(?:gnu )?(?:gplv2|gpl v?2)(?: 0)?", r"gplv2"),
    ("gpl-3", "gpl", r"(?:gnu )?(?:gplv3|gpl v?3)(?: 0)?", r"gplv3"),
    ("gpl", "gnu gpl", r"gnu gpl", r"gnu gpl"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", r"hpnd"),
    ("ipl-1", "ibm public", r"ibm public license(?: version)?(?: 1 0)?", r"ipl 1 0"),
    ("isc", "isc license", r"isc license", r"isc"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", r"isc text"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license(?: (?:v|version))? ?2 1", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lesser general", r"(?:gnu )?lesser general public license(?: (?:v|version))? ?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license", r"lgpl"),
    ("lgpl-2", "library general", r"(?:gnu )?library general public license(?: version)?(?: 2)?(?: 0)?", r"lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?2 1", r"lgplv2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?", r"lgplv3"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", r"lgpl"),
    ("lppl-1.3", "latex project", r"latex project public license(?: version)?(?: 1 3c?)?", r"lppl 1 3c?"),
    ("mit", " mit ", r"mit(?: x11| style)? license", r"mit"),
    ("mit", " mit licen", r"mit licen[cs]ed", r"mit expat"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software", r"mit text"),
    ("mit-0", "no attribution", r"mit no attribution(?: license)?", r"mit 0"),
    ("mpl-1", "mozilla", r"mozilla public license(?: (?:v|version))? ?1(?: 0)?", r"mpl 1 0"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?", r"mplv2"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: (?:v|version))? 1 1", r"mpl 1 1"),
    ("mpl-2", "mozilla", r"mozilla public license(?: (?:v|version))?(?: 2)?(?: 0)?", r"mpl 2 0"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("mulan-2", "mulan", r"mulan (?:psl|permissive software license)(?: v?2)?", r"mulanpsl 2 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license", r"ncsa"),
    ("odbl-1", "open database", r"open database license(?: (?:v|version))?(?: 1 0)?", r"odbl 1 0"),
    ("odc-by", "open data commons", r"open data commons attribution license", r"odc by 1 0"),
    ("pddl-1", "open data commons", r"open data commons public domain dedication(?: and license)?", r"pddl 1 0"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?", r"ofl 1 1"),
    ("osl-3", "open software license", r"open software license(?: (?:v|version))?(?: 3 0)?", r"osl 3 0"),
    ("php-3", "php license", r"php license(?: version)?(?: 3)?(?: 0 ?1?)?", r"php 3 0 ?1?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("psf-2", "python software", r"python software foundation license(?: version)?(?: 2)?", r"psf 2 0|python 2 0"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain", r"licenseref public domain"),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("sspl-1", "server side", r"server side public license(?: (?:v|version))?(?: 1)?", r"sspl 1 0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("upl-1", "universal permissive", r"universal permissive license(?: (?:v|version))?(?: 1 0)?", r"upl 1 0"),
    ("wtfpl", "do what the", r"do what the [a-z]+ you want to public license", r"wtfpl"),
    ("x11", "x11 license", r"x11 license", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("zpl-2.1", "zope", r"zope public license(?: version)?(?: 2 1)?", r"zpl 2 1"),
    ("proprietary", "all rights", r"all rights reserved", r"licenseref proprietary"),
]

# Every match of a rule holds one of these, so most texts are done after a few substring tests.
ANCHORS = ("licen", "gpl", "creative commons", "cc by", "cc0", "public domain", "all rights", "bsd", "notice and disclaimer", "cecill", "mulan", "no attribution", "apache 2", "mpl", "redistribution and use", "hereby granted")

# A name with an optional version is not followed by another version: "license version 1.0" is no version 2.
OTHER_VERSION = r"(?!(?: (?:v|version))? v?[0-9]+ )"

# Wordings around a license's name or identifier: priority, confidence, keyword (the license's own when None), pattern.
WORDINGS = [
    (4, 1.0, "spdx", "spdx license identifier (?:{spdx})"),
    (3, 0.9, None, "(?:licen[cs]ed|released|distributed|available|published|provided|used|covered) (?:under|by) (?:the )?(?:terms (?:of|and conditions of) )?(?:the )?(?:{name})"),
    (2, 0.7, None, "(?:see|read|accept|under|subject to) (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (1, 0.5, None, "(?:{name})"),
]


def signature_rules() -> list[tuple[str, int, float, str, str]]:
    """All rules as (label, priority, confidence, keyword, pattern): every license in every wording."""
    return [
        (label, priority, confidence, gate or keyword, f"(?<= ){wording.format(name=name, spdx=spdx)}(?= ){OTHER_VERSION if label[-1].isdigit() else ''}")
        for priority, confidence, gate, wording in WORDINGS
        for label, keyword, name, spdx in LICENSES
    ]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """(start, end) in words of every match of ``pattern`` in ``words``, which has a space before and after each word."""
    between, found = F.split(words, pattern, -1), F.regexp_extract_all(words, pattern, F.lit(0))
    steps = F.zip_with(between, found, lambda gap, hit: F.struct(_spaces(gap).alias("gap"), _spaces(hit).alias("hit"), hit.isNotNull().alias("is_hit")))
    state = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(acc, x):
        start = acc["at"] + x["gap"]
        more = F.concat(acc["found"], F.array(F.struct(start.alias("start"), (start + x["hit"]).alias("end"))))
        return F.struct((start + F.coalesce(x["hit"], F.lit(0))).alias("at"), F.when(x["is_hit"], more).otherwise(acc["found"]).alias("found"))

    return F.aggregate(steps, state, step, lambda acc: acc["found"])


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find license statements in every text; returns ``docs`` with the columns below.

    n_words: words of the text (runs of letters, digits and non-ASCII characters).
    phrases: (label, start) of every place of a phrase of :data:`PHRASES`, in words from 0.
    licenses: (label, priority, confidence, start, end) of the signature matches that no
    longer match of the same or a higher priority contains, ties included once per label.
    NULL and empty texts have no words and empty arrays.
    """
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    out = docs.withColumn("_words", words)
    rules = signature_rules()
    keywords = sorted({r[3] for r in rules} | set(PHRASES))
    found = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(F.col("_words"), k))
    anchored = reduce(lambda a, b: a | b, (F.contains(F.col("_words"), F.lit(a)) for a in ANCHORS))
    out = out.withColumn("_keywords", F.when(anchored, found).otherwise(F.array().cast("array<string>")))
    rows = F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(confidence).alias("confidence"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
        for label, priority, confidence, keyword, pattern in rules
    ))
    phrases = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(phrase).alias("phrase")) for phrase, label in PHRASES.items()))
    tried = F.filter(rows, lambda r: F.array_contains(F.col("_keywords"), r["keyword"]))
    matches = F.flatten(F.transform(tried, lambda r: F.transform(_places(F.col("_words"), r["pattern"]), lambda p: F.struct(r["label"].alias("label"), r["priority"].alias("priority"), r["confidence"].alias("confidence"), p["start"].alias("start"), p["end"].alias("end")))))

    def contained(m, o):
        inside = (o["start"] <= m["start"]) & (o["end"] >= m["end"])
        longer = (o["end"] - o["start"]) > (m["end"] - m["start"])
        return inside & (((o["priority"] >= m["priority"]) & longer) | (o["priority"] > m["priority"]))

    none = F.size("_keywords") == 0
    found_phrases = F.flatten(F.transform(
        F.filter(phrases, lambda r: F.array_contains(F.col("_keywords"), r["phrase"])),
        lambda r: F.transform(_places(F.col("_words"), F.concat(F.lit("(?<= )"), r["phrase"], F.lit("(?= )"))), lambda p: F.struct(r["label"].alias("label"), p["start"].alias("start"))),
    ))
    out = out.withColumns({
        "n_words": F.when(F.length("_words") == 2, 0).otherwise(_spaces(F.col("_words")) - 1).cast("long"),
        "phrases": F.when(none, F.array().cast("array<struct<label:string,start:int>>")).otherwise(found_phrases),
        "licenses": F.when(none, F.array().cast("array<struct<label:string,priority:int,confidence:double,start:int,end:int>>")).otherwise(matches),
    })
    kept = F.filter("licenses", lambda m: ~F.exists("licenses", lambda o: contained(m, o)))
    return out.withColumn("licenses", kept).drop("_words", "_keywords")


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its counted phrases, all license labels and the confidence of the surest one."""
    found = detect_licenses(docs.select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    named = F.transform("phrases", lambda p: p["label"])
    highest = reduce(F.greatest, [F.coalesce(F.array_max(F.transform("licenses", lambda m: m["confidence"])), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.8).otherwise(0.0)])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("licenses", lambda m: m["label"]))).alias("labels"),
        highest.alias("score"),
    )
