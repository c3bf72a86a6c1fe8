"""Recognise licences in texts by their sentences.

A text is normalised (lower case, one space for anything but letters and
digits) with a bar wherever a sentence may end, and known licence sentences are
looked up from bar to bar.  Bars inside a known sentence do not matter, so it is
found however its lines are wrapped, indented or commented out.
The identifiers found, in text order, are then matched against ordered rules:
the first rule whose sequence occurs takes its sentences, and later rules see
what is left.  So a full licence text is reported once, and its parts are not
reported again as shorter licences.

It runs as Spark SQL expressions inside the scan, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier and wording of each known sentence, from the public licence texts.
# <name> stands for one to twelve words, such as a holder's or a program's name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "no-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of <name> nor the names of <name> may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse-author": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorse-names": "The names of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2-text": "Apache License Version 2.0, January 2004",
    "apache-2-text-link": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "gpl-3-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "lgpl-2.1-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-or-later": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-only": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-3-only": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation.",
    "gpl-2-text": "GNU General Public License Version 2, June 1991",
    "gpl-3-text": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2-text": "GNU Library General Public License Version 2, June 1991",
    "lgpl-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-2-text": "Mozilla Public License Version 2.0",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mit-name": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0-waiver": "To the extent possible under law, <name> has waived all copyright and related or neighboring rights to <name>.",
    "cc0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\").",
    "epl-1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at <name>",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at <name>",
    "epl-2-long": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at <name>",
    "epl-1-text": "Eclipse Public License - v 1.0",
    "epl-2-text": "Eclipse Public License - v 2.0",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "boost-text": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

# What short statements call the licences: "released under the ...".
CALLED = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "GPL-2.0-only": ["GNU General Public License v2.0", "GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL v2"],
    "GPL-3.0-only": ["GNU General Public License v3.0", "GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL v3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
}

# Licence and the sentences that make it up, tried in this order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-author"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-text"]),
    ("Apache-2.0", ["apache-2-text-link"]),
    ("Apache-2.0", ["apache-2"]),
    # A full text ends with a notice as an example, which is no choice of version.
    ("AGPL-3.0-only", ["agpl-3-text", "agpl-3-or-later"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text", "lgpl-2.1-or-later"]),
    ("LGPL-2.0-only", ["lgpl-2-text", "lgpl-2-or-later"]),
    ("GPL-3.0-only", ["gpl-3-text", "gpl-3-or-later"]),
    ("GPL-2.0-only", ["gpl-2-text", "gpl-2-or-later"]),
    ("AGPL-3.0-only", ["agpl-3-text"]),
    ("LGPL-3.0-only", ["lgpl-3-text"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text"]),
    ("LGPL-2.0-only", ["lgpl-2-text"]),
    ("GPL-3.0-only", ["gpl-3-text"]),
    ("GPL-2.0-only", ["gpl-2-text"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("LGPL-2.0-or-later", ["lgpl-2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("GPL-3.0-only", ["gpl-3-only"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("MPL-2.0", ["mpl-2"]),
    ("MPL-2.0", ["mpl-2-text"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-long"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-text"]),
    ("EPL-1.0", ["epl-1"]),
    ("EPL-1.0", ["epl-1-text"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-2.0", ["epl-2-long"]),
    ("EPL-2.0", ["epl-2-text"]),
    ("BSL-1.0", ["boost-text", "boost-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense"]),
]

RULES += [(licence, [f"called-{licence}"]) for licence in CALLED]
RULES += [(licence, [f"identifier-{licence}"]) for licence in dict.fromkeys(name for name, _ in RULES)]

# Every known sentence holds one of these, so texts without them need no lookup.
CUES = ["licens", "under ", "permi", "software", "redistribution", "endorse", "waived", "jurisdictions"]

# A sentence may end at its closing mark or a bracket before white space, before a
# bracket, a dash or a link, at a line without letters and digits, before a line that
# starts with a capital, digit, comment mark or bracket, and after an identifier line.
SENTENCE_END = (
    r"""[.!?:)\]]["')\]]*\s+|\s+[-\u2013\u2014]+\s+|\s+(?=[(<\[]|https?://)"""
    r"""|\n[^\p{L}\p{N}\n]*(?=[\p{Lu}\p{N}\n])|\n(?=[*#/(])|(?<=SPDX-License-Identifier: {0,9}[A-Za-z0-9.-]{1,40})\s"""
)
GAP = "[ |]+"
NAME = rf"[\p{{L}}\p{{N}}]+(?:{GAP}[\p{{L}}\p{{N}}]+){{0,11}}?"


def _pattern(wording: str) -> str:
    """Regular expression for a wording in a normalised text."""
    parts = re.findall(r"<name>|[^\W_]+", wording.lower())
    # A name at the start begins with its sentence, so no bar stands in it.
    first = NAME.replace(GAP, " ") if parts[0] == "<name>" else parts[0]
    return GAP.join([first, *(NAME if part == "<name>" else part for part in parts[1:])])


def _known() -> tuple[dict[str, str], str]:
    """The regular expression of each known sentence, and one for all of them."""
    patterns = {name: _pattern(wording) for name, wording in SENTENCES.items()}
    for licence in dict.fromkeys(name for name, _ in RULES):
        patterns[f"identifier-{licence}"] = _pattern(f"SPDX-License-Identifier: {licence}")
    # Longer wordings first, as a shorter one may be their beginning.
    every = sorted(patterns.values(), key=len, reverse=True)
    who = rf"(?:{NAME.replace(GAP, ' ')} (?:is|are) )?"
    lead = rf"{who}(?:released|licensed|distributed|available|published){GAP}under(?:{GAP}the{GAP}terms{GAP}of)?(?:{GAP}(?:the|a))?{GAP}"
    called = {licence: sorted(map(_pattern, names), key=len, reverse=True) for licence, names in CALLED.items()}
    patterns |= {f"called-{licence}": f"{lead}(?:{'|'.join(names)})" for licence, names in called.items()}
    names = sorted((n for names in called.values() for n in names), key=len, reverse=True)
    return patterns, "|".join([*every, f"{lead}(?:{'|'.join(names)})"])


def _normalised(text: Column) -> Column:
    marked = F.concat(F.lit("|"), F.regexp_replace(text, SENTENCE_END, "|"), F.lit("|"))
    return F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}|]+", " ")


def _has_cue(text: Column) -> Column:
    return F.lower(text).rlike("|".join(CUES))


def licence_sentences(text: str | Column) -> Column:
    """Identifiers of the known sentences of a text, in text order."""
    text = F.col(text) if isinstance(text, str) else text
    patterns, any_known = _known()
    found = F.regexp_extract_all(_normalised(text), F.lit(rf"\| ?({any_known})(?= ?\|)"), F.lit(1))
    named = F.transform(found, lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in patterns.items())))
    return F.when(_has_cue(text), named).otherwise(F.array().cast("array<string>"))


def matched_rules(sentences: Column) -> Column:
    """Struct of the ``licenses`` whose rules match, in rule order, and the
    ``unmatched`` sentence identifiers that no rule took."""
    joined = F.concat(F.lit("|"), F.array_join(F.transform(sentences, lambda s: F.concat(s, F.lit("|"))), "|"))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(ids) + "|").alias("ids")) for name, ids in RULES))
    start = F.struct(joined.alias("left"), F.array().cast("array<string>").alias("licenses"))

    def apply(state: Column, rule: Column) -> Column:
        hit = state["left"].contains(rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.when(hit, F.array_union(state["licenses"], F.array(rule["name"]))).otherwise(state["licenses"]).alias("licenses"),
        )

    def finish(state: Column) -> Column:
        unmatched = F.filter(F.split(state["left"], r"\|+"), lambda x: x != "")
        return F.struct(state["licenses"].alias("licenses"), unmatched.alias("unmatched"))

    return F.aggregate(rules, start, apply, finish)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences, licenses, unmatched`` added
    (replacing such columns).

    The lists are empty for NULL and empty texts and for texts without a known
    sentence; a licence named twice is listed once.
    """
    found = F.coalesce(licence_sentences(text), F.array().cast("array<string>"))
    listed = docs.withColumn("license_sentences", found)
    if text == "license_sentences":
        raise ValueError("the text column cannot be named like a result column")
    rules = matched_rules(F.col("license_sentences"))
    return listed.withColumn("unmatched", rules).withColumns(
        {"licenses": F.col("unmatched.licenses"), "unmatched": F.col("unmatched.unmatched")}
    )
