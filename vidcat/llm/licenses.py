"""Licence notices in texts, by Dice similarity to templates.

Sentences and paragraphs of a text are normalised to words.  Each is compared
with the templates of a fitting size: a Dice coefficient of t or more needs
sizes within t / (2 - t) of each other.  The version number and words such as
NonCommercial or Lesser must agree as well: a notice that differs in nothing
else is another licence.  Everything is one expression per row; nothing is
shuffled.
"""

from __future__ import annotations

import re
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Customary notices, as authors put them into their texts, and passages that tell the full licence texts apart.
LICENSE_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ],
    "BSD": ["Released under the BSD License."],
    "Zlib": ["Released under the zlib License."],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License (\"Public License\").",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\").",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License (\"Public License\").",
    ],
    "CC-BY-SA-3.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NoDerivatives 4.0 International Public License (\"Public License\").",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License (\"Public License\").",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in each case including portions thereof.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    ],
    "CC0-1.0": [
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\").",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
}

# Words that tell apart licences whose notices are otherwise alike.
TELLING_WORDS = r"non-?commercial|no-?deriv|share-?alike|(?<![a-z])(?:nc|nd|sa)(?![a-z])|lesser|library general|affero"
VERSION = r"[0-9]+(?:\.[1-9][0-9]*)?"
BSD_GRANT = r"(?i)redistribution\s+and\s+use\s+in\s+source"
BSD_THIRD_CLAUSE = r"(?i)neither\s+the\s+names?\s+of"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _terms(notice: str) -> str:
    """The telling words of a notice and the first number in it, such as its version."""
    text = notice.lower()
    return " ".join([*sorted(set(re.findall(TELLING_WORDS, text))), *re.findall(VERSION, text)[:1]])


def _terms_of(notice: Column) -> Column:
    text = F.lower(notice)
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(text, F.lit(TELLING_WORDS), F.lit(0))))
    return F.concat_ws(" ", words, F.slice(F.regexp_extract_all(text, F.lit(VERSION), F.lit(0)), 1, 1))


def _bigrams(notice: str) -> list[str]:
    words = re.findall("[a-z0-9]+", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _anchors(bigrams: list[str], threshold: float) -> list[str]:
    """So many of a template's bigrams that a similar enough text must have one of them; the longest are the rarest."""
    needed = threshold / (2 - threshold) * len(bigrams)
    return sorted(bigrams, key=len, reverse=True)[:floor(len(bigrams) - needed + 1e-9) + 1]


def _any_of(words: list[str]) -> str:
    """A regular expression for texts that start with one of these; common beginnings are tried once."""
    if "" in words:
        return ""
    following: dict[str, list[str]] = {}
    for word in words:
        following.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(("[^a-z0-9]+" if c == " " else c) + _any_of(rest) for c, rest in sorted(following.items())) + ")"


def license_matches(text: Column, notices: dict[str, list[str]] | None = None, threshold: float = 0.8) -> Column:
    """Array of (license, dice, notice) for the sentences and paragraphs of `text` that match a template."""
    templates = [(name, _bigrams(n), _terms(n)) for name, all_notices in (notices or LICENSE_NOTICES).items() for n in all_notices]
    known = F.array(*(
        F.struct(F.lit(n).alias("license"), F.array(*map(F.lit, b)).alias("bigrams"), F.lit(t).alias("terms")) for n, b, t in templates
    ))
    sizes = [len(b) for _, b, _ in templates]
    ratio = threshold / (2 - threshold)
    low, high = min(sizes) * ratio, max(sizes) / ratio
    # Lines, sentences that may run over several lines, and paragraphs.
    units = F.array_distinct(F.concat(
        F.split(text, r"(?<=[.!?])\s+|\n+"), F.split(text, r"(?<=[.!?])\s+|:\s*\n|\n\s*\n"), F.split(text, r"\n\s*\n")
    ))

    def bigrams(unit: Column) -> Column:
        words = F.filter(F.split(F.lower(unit), "[^a-z0-9]+"), lambda w: w != "")
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))

    parsed = F.transform(units, lambda u: F.struct(u.alias("notice"), bigrams(u).alias("bigrams")))
    sized = F.filter(parsed, lambda u: F.size(u["bigrams"]).between(low, high))
    fitting = F.transform(sized, lambda u: F.struct(u["notice"].alias("notice"), u["bigrams"].alias("bigrams"), _terms_of(u["notice"]).alias("terms")))

    def compare(unit: Column) -> Column:
        n = F.size(unit["bigrams"])
        near = F.filter(known, lambda t: F.size(t["bigrams"]).between(n * ratio, n / ratio) & (t["terms"] == unit["terms"]))
        return F.transform(near, lambda t: F.struct(
            (2 * F.size(F.array_intersect(unit["bigrams"], t["bigrams"])) / (n + F.size(t["bigrams"]))).alias("dice"),
            t["license"].alias("license"), unit["notice"].alias("notice"),
        ))

    best = F.transform(fitting, lambda u: F.array_max(compare(u)))
    matches = F.filter(best, lambda m: m["dice"] >= threshold)  # without a template of the same terms there is no coefficient
    # The three-clause licence holds the grant of the two-clause one, which stands alone only where grants outnumber third clauses.
    longer = F.exists(matches, lambda m: m["license"] == "BSD-3-Clause") & (_count(text, BSD_GRANT) <= _count(text, BSD_THIRD_CLAUSE))
    matches = F.when(longer, F.filter(matches, lambda m: m["license"] != "BSD-2-Clause")).otherwise(matches)
    anchors = sorted({a for _, b, _ in templates for a in _anchors(b, threshold)})
    return F.when(F.lower(text).rlike("(?<![a-z0-9])" + _any_of(anchors)), matches)


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row per document: `doc_id`, the best matching `license`, its `dice`, and all distinct `licenses` found.

    A text without a notice, null or empty, has a null `license`, a `dice` of 0
    and no `licenses`.  Texts are read whole, however long.  Of equal coefficients the later license name wins.
    """
    found = docs.select("doc_id", F.coalesce(license_matches(F.col("text"), notices, threshold), F.array()).alias("found"))
    best = F.array_max("found")
    return found.select(
        "doc_id", best["license"].alias("license"), F.coalesce(best["dice"], F.lit(0.0)).alias("dice"),
        F.array_sort(F.array_distinct(F.transform("found", lambda m: m["license"]))).alias("licenses"),
        best["notice"].alias("notice"),
    )
