"""License statements in texts, by ordered signature rules.

Each rule is a regular expression over a text's words. Rules come from a table
of licenses and a few ways to state one, and from sentences that only the
licenses themselves hold. A text is only looked at closely if it
holds what every match must contain; then rules are tried at words that can begin a statement. Where
several match, the one of higher priority wins, then the longer one, and a
detection inside another of equal or higher priority is dropped. Every license of an
SPDX expression such as ``MIT OR Apache-2.0`` is a detection of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licenses: label and how it is named, as a pattern over lower-case words without punctuation.
LICENSES = {
    "0bsd": "0bsd|zero clause bsd|bsd zero clause",
    "afl-3.0": "academic free license( version)?( v?3 0)?|afl 3 0",
    "agpl-3.0": "(gnu )?affero general public license|(gnu )?agpl( ?v?3( 0)?)?",
    "apache-1.1": "apache( software)? license( version)? 1 1|apache 1 1",
    "apache-2.0": "apache( software)? license( version)?( v?2( 0)?)?|apache( v?2( 0)?)",
    "apsl-2.0": "apple public source license|apsl( 2 0)?",
    "artistic-2.0": "artistic license( 2 0)?|artistic 2 0",
    "beerware": "beer ?ware license|beerware",
    "bsd-2-clause": "(simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause",
    "bsd-3-clause": "(new|revised|modified|3 clause|three clause) bsd|bsd 3 clause",
    "bsd-4-clause": "(original|4 clause|four clause) bsd|bsd 4 clause",
    "bsl-1.0": "boost software license( version)?( 1 0)?|bsl 1 0",
    "busl-1.1": "business source license( 1 1)?|busl 1 1",
    "cc-by-4.0": "(cc|creative commons) (by|attribution)( v?[234] [05])?( international)?",
    "cc-by-nc-4.0": "(cc|creative commons) (by nc|attribution non ?commercial)( v?[234] [05])?",
    "cc-by-nc-nd-4.0": "(cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative)?s)( v?[234] [05])?",
    "cc-by-nc-sa-4.0": "(cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)( v?[234] [05])?",
    "cc-by-nd-4.0": "(cc|creative commons) (by nd|attribution no ?deriv(ative)?s)( v?[234] [05])?",
    "cc-by-sa-4.0": "(cc|creative commons) (by sa|attribution share ?alike)( v?[234] [05])?",
    "cc0-1.0": "cc0( 1 0)?|(creative commons|cc) zero",
    "cddl-1.0": "common development and distribution license( 1 [01])?|cddl( 1 [01])?",
    "cecill-2.1": "cecill( 2 [01])?",
    "cpl-1.0": "common public license( version)?( 1 0)?|cpl 1 0",
    "ecl-2.0": "educational community license|ecl 2 0",
    "epl-1.0": "eclipse public license( version)?( v?1 0)|epl 1 0",
    "epl-2.0": "eclipse public license( version)?( v?2 0)?|epl 2 0",
    "eupl-1.2": "european union public licen[cs]e( v?1 2)?|eupl( 1 2)?",
    "gfdl-1.3": "(gnu )?free documentation license( version)?( 1 [123])?|gfdl( 1 [123])?",
    "gpl-1.0": "(gnu )?(general public license|gpl)( version)? ?v?1( 0)?",
    "gpl-2.0": "(gnu )?(general public license|gpl)( version)? ?v?2( 0)?",
    "gpl-3.0": "(gnu )?(general public license|gpl)( version)? ?v?3( 0)?",
    "isc": "isc",
    "lgpl-2.1": "(gnu )?(lesser|library) general public license( version)?( v?2( [01])?)|(gnu )?lgpl( v?2( [01])?)",
    "lgpl-3.0": "(gnu )?lesser general public license( version)?( v?3( 0)?)?|(gnu )?lgpl( v?3( 0)?)?",
    "lppl-1.3c": "latex project public license|lppl( 1 3c?)?",
    "mit": "mit|expat",
    "mit-0": "mit 0|mit no attribution",
    "mpl-1.1": "mozilla public license( version)? 1 1|mpl 1 1",
    "mpl-2.0": "mozilla public license( version)?( v?2( 0)?)?|mpl( 2 0)?",
    "ms-pl": "microsoft public license|ms pl",
    "ms-rl": "microsoft reciprocal license|ms rl",
    "mulanpsl-2.0": "mulan permissive software license|mulanpsl( 2 0)?",
    "ncsa": "university of illinois( ncsa)?( open source)?|ncsa",
    "odbl-1.0": "open database license|odbl( 1 0)?",
    "odc-by-1.0": "open data commons attribution|odc by( 1 0)?",
    "ofl-1.1": "(sil )?open font license( version)?( 1 1)?|ofl( 1 1)?",
    "openssl": "openssl",
    "osl-3.0": "open software license( version)?( v?3 0)?|osl 3 0",
    "php-3.01": "php license( version)?( 3 01)|php 3 01",
    "postgresql": "postgresql",
    "psf-2.0": "python software foundation|psf( 2 0)?",
    "public-domain": "public domain",
    "python-2.0": "python( 2 0)",
    "qpl-1.0": "q public license|qpl( 1 0)?",
    "ruby": "ruby",
    "sspl-1.0": "server side public license|sspl( 1 0)?",
    "unlicense": "unlicense",
    "upl-1.0": "universal permissive license|upl( 1 0)?",
    "vim": "vim",
    "w3c": "w3c( software)?( notice)?",
    "wtfpl": "wtfpl|do what the fuck you want to public license",
    "zlib": "zlib( libpng)?",
    "zpl-2.1": "zope public license|zpl( 2 1)?",
}
#: Licenses whose names are also those of institutions and programs: 'published by MIT' and 'used with Ruby' state no license.
SHARED_NAMES = {"isc", "mit", "ncsa", "openssl", "php-3.01", "postgresql", "psf-2.0", "python-2.0", "ruby", "vim", "w3c", "zlib"}
#: Sentences of the licenses themselves: label, what a text must hold for them, and pattern.
_GNU = "redistribute it and or modify it under the terms of the {} as published by the free software foundation (either )?version {}"
SENTENCES = [
    ("0bsd", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("agpl-3.0", "redistribute it", _GNU.format("(gnu )?affero general public license", "3")),
    ("apache-2.0", "reproduction and distribution", "terms and conditions for use reproduction and distribution"),
    ("beerware", "retain this notice", "retain this notice you can do whatever you want with this stuff"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", "endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", "advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("gpl-2.0", "redistribute it", _GNU.format("(gnu )?general public license", "2")),
    ("gpl-3.0", "redistribute it", _GNU.format("(gnu )?general public license", "3")),
    ("isc", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("lgpl-2.1", "redistribute it", _GNU.format("(gnu )?(lesser|library) general public license", "2( 1)?")),
    ("lgpl-3.0", "redistribute it", _GNU.format("(gnu )?lesser general public license", "3")),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("ncsa", "deal with the software", "deal with the software without restriction including without limitation the rights"),
    ("ofl-1.1", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("zlib", "held liable", "without any express or implied warranty in no event will the authors be held liable"),
]
#: Ways to state a license: priority (smaller wins), confidence and pattern. NAME stands for the license, LINK for
#: one of ``LINKS``. A joined license follows ``or`` or ``and`` in an SPDX expression, which ``&`` marks.
FORMS = {
    "identifier": (1, 1.0, "(spdx license identifier|license identifier) (NAME)"),
    "joined": (1, 1.0, "(&or|&and) (NAME)"),
    "granted": (2, 0.95, "(licensed|released|distributed|published|provided|dual licensed|available|redistributed|used|copied) "
                         "(only )?(LINK) (the |a |an )?(terms (and conditions )?of (the )?)?(NAME)( licen[cs]e)?"),
    "field": (3, 0.8, "(license|licence|licenses|licensing) (is |are |type |name )?(the |a |an )?(NAME)( licen[cs]e)?"),
    "named": (4, 0.6, "(NAME) (public )?licen[cs]e"),
}
#: How a license is granted; with ``SHARED_NAMES`` only the first tells.
LINKS = ("under", "with", "by", "through", "according to")
#: Phrases that always count, wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: What a text must hold for a form or phrase to match, as a pattern; for forms that are not listed, ``KEYWORD``.
#: A license can be granted by its name alone, as in 'released under the GPLv3'.
NEEDS = {"granted": FORMS["granted"][2].replace("LINK", "|".join(LINKS))}
KEYWORD = "licen"
#: Most words that a detection spans.
REACH = 28


def _rules() -> Column:
    """All rules as one constant array, in order of priority."""
    rows = [(priority, label, confidence, pattern.replace("NAME", name).replace("LINK", LINKS[0] if label in SHARED_NAMES else "|".join(LINKS)))
            for priority, confidence, pattern in FORMS.values() for label, name in LICENSES.items()]
    rows += [(1, label, 1.0, pattern) for label, _, pattern in SENTENCES]
    return F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(label).alias("label"), F.lit(c).alias("confidence"),
                              F.lit(f"^({r})(?= |$)").alias("pattern")) for p, label, c, r in rows])


_NAMES = "|".join(LICENSES.values())
_ANY = "|".join([pattern.replace("NAME", _NAMES).replace("LINK", "|".join(LINKS)) for _, _, pattern in FORMS.values()]
                + [pattern for _, _, pattern in SENTENCES])
#: One pattern for all rules, to try before each by itself.
_STARTS = f"^({_ANY})(?= |$)"
#: The part of an SPDX expression before an ``or`` or ``and``.
_EXPRESSION = f"license identifier ({_NAMES})( only| or later)?( (or|and) ({_NAMES})( only| or later)?)*$"


def _first_words(pattern: str) -> list[str]:
    """Every word that a match of the pattern can begin with.

    Knows what the rules are written in: letters, groups, ``|``, ``?`` and sets such as ``[cs]``.
    """
    def read(i: int) -> tuple[set[str], int]:
        found, now = set(), {""}
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                found, now, i = found | now, {""}, i + 1
                continue
            if pattern[i] == "(":
                part, i = read(i + 1)
            elif pattern[i] == "[":
                end = pattern.index("]", i)
                part, i = set(pattern[i + 1:end]), end
            else:
                part = {pattern[i]}
            i += 1
            if pattern[i:i + 1] == "?":
                part, i = part | {""}, i + 1
            # A space ends the first word; what follows it does not matter.
            now = {a if a.endswith(" ") else a + b for a in now for b in part}
        return found | now, i

    return sorted({word.strip() for word in read(0)[0]})


def _phrase_places(phrase: str, label: str) -> Column:
    """(start, label) wherever the phrase's words follow each other in ``_words``."""
    first, *more = phrase.split(" ")

    def at(word: Column, i: Column) -> Column:
        same = word == first
        for k, other in enumerate(more, 1):
            same = same & F.coalesce(F.get("_words", i + k) == other, F.lit(False))
        return F.when(same, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.filter(F.transform("_words", at), lambda p: p.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add what each whole text says about licenses.

    New columns: n_words; phrases, an array of (label, start) for every place
    of a phrase in ``PHRASES``; and licenses, an array of (start, n_words,
    priority, label, confidence) for the rules' detections. Places count words from 0.
    Words are runs of digits, letters and non-ASCII characters. Null and empty texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    held = F.col("_plain").rlike("(?i)" + "|".join(sorted({KEYWORD, *(keyword for _, keyword, _ in SENTENCES)})))
    for need in NEEDS.values():
        held = held | F.col("_plain").rlike(rf"(?i)\b({need.replace('NAME', _NAMES)})(?= |$)")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    out = docs.withColumn("_plain", plain).withColumn("n_words", F.when(F.col("_plain") == "", F.lit(0)).otherwise(
        F.length("_plain") - F.length(F.replace("_plain", F.lit(" "), F.lit(""))) + 1).cast("long"))
    out = out.withColumn("_words", F.when(held, F.split(F.translate("_plain", upper, lower), " ")).otherwise(
        F.array().cast("array<string>")))

    places = F.concat(*[_phrase_places(phrase, label) for phrase, label in PHRASES.items()])
    out = out.withColumn("phrases", F.array_sort(places))

    # Text from each word on, as far as a detection may reach, where some rule matches at all.
    def from_here(w: Column, i: Column) -> Column:
        text = F.array_join(F.slice("_words", i + 1, F.lit(REACH)), " ")
        before = F.array_join(F.slice("_words", F.greatest(i - REACH + 1, F.lit(1)), F.least(i, F.lit(REACH))), " ")
        joins = w.isin("or", "and") & F.get("_words", i + 1).isin(_first_words(_NAMES)) & before.rlike(_EXPRESSION)
        return F.struct(i.cast("long").alias("start"), F.when(w.isin(_first_words(_ANY)), text)
                        .when(joins, F.concat(F.lit("&"), text)).alias("text"))

    ahead = F.transform("_words", from_here)
    out = out.withColumn("_ahead", F.filter(ahead, lambda a: a["text"].rlike(_STARTS)))
    span = lambda found: F.length(found) - F.length(F.replace(found, F.lit(" "), F.lit(""))) + 1
    best = F.transform("_ahead", lambda a: F.array_min(F.transform(
        F.filter(_rules(), lambda r: F.rlike(a["text"], r["pattern"])), lambda r: F.struct(
            a["start"].alias("start"), r["priority"].alias("priority"),
            (-span(F.call_function("regexp_extract", a["text"], r["pattern"], F.lit(0)))).alias("size"), r["label"].alias("label"),
            r["confidence"].alias("confidence")))))
    out = out.withColumn("_best", F.filter(best, lambda b: b.isNotNull()))
    # Detections come in order of their start, one for each, so one that contains another is among the last few before it.
    inside = lambda b, i: F.exists(
        F.slice("_best", F.greatest(i - REACH + 1, F.lit(1)), F.least(i, F.lit(REACH))),
        lambda e: (e["start"] < b["start"]) & (e["start"] - e["size"] >= b["start"] - b["size"]) & (e["priority"] <= b["priority"]))
    kept = F.transform(F.filter("_best", lambda b, i: ~inside(b, i)), lambda b: F.struct(
        b["start"], (-b["size"]).alias("n_words"), b["priority"], b["label"], b["confidence"]))
    return out.withColumn("licenses", kept).select(*docs.columns, "n_words", "phrases", "licenses")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its phrases' places and all license labels.

    Columns: doc_id, n_words, n_base, first_word, last_word (places of phrases),
    base_labels, labels (distinct, sorted, joined by commas), score (confidence of the surest finding, 0 without any).
    """
    starts = F.transform("phrases", lambda p: p["start"])
    own = F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.greatest(F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0)),
                      F.when(F.size("phrases") > 0, 0.6).otherwise(0.0))
    return scan_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(own).alias("base_labels"),
        joined(F.concat(own, F.transform("licenses", lambda d: d["label"]))).alias("labels"), sure.alias("score"))
