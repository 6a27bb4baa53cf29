"""Recognise licences in texts by the sentences that state them.

Sentences are normalised (lower case, runs of anything but letters and digits as one space) and
mapped to the identifiers of known licence sentences. The sequence of identifiers of a text is then
matched against rules in order: a rule applies where its sentences follow one another, and takes
them away from the rules after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.quality_rules import bind

#: How short statements may begin: "This project is licensed under ...", "Copyright 2020 X, all rights reserved".
OPENING = r"(?:(?:this|the|our) (?:[a-z0-9]+ ){1,3}?(?:is|are) (?:also )?|copyright (?:[a-z0-9]+ ){1,12}?)?"

#: Known licence sentences, normalised and without such an opening.
SENTENCES = {
    "agpl3-grant": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "apache-short": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-long": "licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc0": "released under cc0 1 0",
    "gpl2-grant": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "gpl2-short": "licensed under the gnu general public license version 2",
    "gpl3-short": "licensed under the gnu general public license version 3",
    "gpl3-grant": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "lgpl21-grant": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "mit-licensed": "licensed under the mit license",
    "mit-short": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mpl2-grant": "subject to the terms of the mozilla public license v 2 0",
    "reserved": "all rights reserved",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Licence and the sentences that state it, one after the other; the first rule that fits wins.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-short"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("GPL-3.0-or-later", ["gpl3-grant"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("GPL-2.0-only", ["gpl2-short"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("MPL-2.0", ["mpl2-grant"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC0-1.0", ["cc0"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Tags such as "SPDX-License-Identifier: MIT" are sentences too, one for each licence above.
TAG = "spdx-license-identifier:"
for _licence in sorted({name for name, _ in RULES[:-1]} | {"GPL-2.0", "GPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only"}):
    SENTENCES[f"tag-{_licence}"] = f"spdx license identifier {_licence.lower().replace('-', ' ').replace('.', ' ')}"
    RULES.append((_licence, [f"tag-{_licence}"]))

#: Every known sentence holds one of these, so that texts without any are not taken apart.
HINTS = r"(?i)licen[sc]e|copyright|redistribut|all[^a-z0-9]+rights|cc0|unencumbered"


#: Breaks that no sentence runs across, and those that may end a sentence or wrap it.
END = r"\n\s*\n|(?<=[.!?:])\s+"
WRAP = r"\n|(?<=;)\s+"


def recognised(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order, whether or not their lines are wrapped.

    In the lower-case text, E stands for an end and W for a wrap. A sentence lies between any two of them.
    """
    tagged = F.regexp_replace(F.lower(text), rf"{TAG}\s*", "spdx license identifier ")
    marked = F.regexp_replace(F.regexp_replace(tagged, END, "E"), WRAP, "W")
    plain = F.concat(F.lit("E"), F.regexp_replace(marked, "[^a-z0-9EW]+", " "), F.lit("E"))
    longest_first = sorted(SENTENCES.values(), key=len, reverse=True)
    every = "|".join(sentence.replace(" ", "[ W]++") for sentence in longest_first)
    opening = OPENING.replace(" ", "[ W]")
    found = F.regexp_extract_all(plain, F.lit(f"(?<=[EW]) ?{opening}({every})(?= ?[EW])"), F.lit(1))
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    return F.transform(found, lambda s: F.try_element_at(known, F.regexp_replace(s, "[ W]+", " ")))


def licences(sentences: Column) -> Column:
    """Licences that the rules find in a sequence of sentence identifiers, in the order of the rules."""
    rules = F.array(*[F.struct(F.lit(n).alias("licence"), F.lit(f" {'  '.join(own)} ").alias("own")) for n, own in RULES])
    start = F.struct(F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(done: Column, rule: Column) -> Column:
        fits = F.contains(done.left, rule.own)
        return F.struct(
            F.when(fits, F.replace(done.left, rule.own, F.lit(" | "))).otherwise(done.left).alias("left"),
            F.when(fits, F.array_append(done.found, rule.licence)).otherwise(done.found).alias("found"),
        )

    return F.array_distinct(F.aggregate(rules, start, apply, lambda done: done.found))


def scan_licences(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in every whole text: id, sentences (identifiers in order), licences.

    Sentences begin and end at a line break or at a mark followed by a blank, and may be wrapped over
    several lines. One row comes out per input row, repeated rows included; a null text states none.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.when(text.rlike(HINTS), recognised(text)).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.col(id_col), bind(found, lambda own: F.struct(own.alias("sentences"), licences(own).alias("licences"))).alias("r"))
    return rows.select(id_col, "r.*")
