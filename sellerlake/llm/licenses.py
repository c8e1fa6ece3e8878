"""License scans by diagonal voting.

All rolling word pairs of every document are joined with the word pairs of known license
wordings.  A match votes for the diagonal (place in the document minus place in the wording) on
which both texts run side by side.  Neighbouring diagonals, which a dropped or added word
causes, are merged.  A span counts when its own words match densely and are enough: a license's name, or a
passage of its text.

Word pairs are compared by 64-bit hash.  The three short phrases must match in full; they
are counted at every place.  A null text counts as empty; a document without words or
licenses keeps its row.  Repeated rows are scanned separately.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlake.llm.shared import documents

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Names that mark a license.
NAMES = {
    "apache-2.0": ["apache license version 2 0", "apache license 2 0"],
    "mit": ["mit license"],
    "bsd": ["bsd 2 clause license", "bsd 3 clause license"],
    "gpl-3": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl v3"],
    "gpl-2": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl v2"],
    "lgpl": ["gnu lesser general public license"],
    "mpl-2.0": ["mozilla public license v 2 0", "mozilla public license version 2 0"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc": ["creative commons attribution 4 0 international"],
}
#: Texts and notices of common licenses; a passage of them marks the license.
TEXTS = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY
        THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
        THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation. This program is distributed in the hope that it will be useful,
        but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU General Public License for more details. You should have received a copy of the GNU General Public License
        along with this program.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: The share of a span's word pairs that must match, the pairs that make a passage of a license text (a name must be
#: whole), and the most words that a span may add or drop in a row.
COVERAGE, PASSAGE, DRIFT = 0.75, 12, 2


def wording_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of every wording, with the pairs that a span must hold (a fixed table of about a thousand rows)."""
    wordings = [(label, text, True) for text, label in PHRASES.items()]
    wordings += [(label, text, False) for group in (NAMES, {k: [v] for k, v in TEXTS.items()}) for label, texts in group.items() for text in texts]
    rows = [(number, label, base, len(words) - 1, at, *words[at:at + 2])
            for number, (label, text, base) in enumerate(wordings) for words in [re.findall(WORD, text.lower())] for at in range(len(words) - 1)]
    return (spark.createDataFrame(rows, "wording int, label string, base boolean, pairs int, at int, a string, b string")
            .select("wording", "label", "base", "pairs", "at", F.xxhash64("a", "b").alias("pair")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("w"))
    following = F.concat(F.slice("w", 2, 2_000_000_000), F.array(F.lit("")))
    # The first element, null, keeps every document in the join.
    pairs = F.concat(F.array(F.lit(None).cast("long")), F.zip_with("w", following, lambda a, b: F.xxhash64(a, b)))
    places = words.select("doc_id", "row", F.size("w").cast("long").alias("n_words"), F.posexplode(pairs).alias("place", "pair"))
    wordings = wording_pairs(docs.sparkSession)
    kept = wordings.unionByName(docs.sparkSession.createDataFrame([(-1,)], "wording int"), allowMissingColumns=True)
    votes = (places.join(F.broadcast(kept), places.pair.eqNullSafe(kept.pair))
             .groupBy("row", "doc_id", "n_words", "wording", "label", "base", "pairs", (F.col("place") - 1 - F.col("at")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("place").alias("start"), F.max("place").alias("end")))

    order = Window.partitionBy("row", "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True)) | F.col("base")
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "doc_id", "n_words", "wording", "label", "base", "pairs", "span")
             .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"),
                  F.min("diagonal").cast("long").alias("first")))
    length = F.col("end") - F.col("start") + 1
    enough = F.least("pairs", F.lit(PASSAGE))
    found = F.when(F.col("base"), F.col("votes") == F.col("pairs")).otherwise(
        (F.col("votes") >= enough) & (length <= F.col("votes") / COVERAGE + DRIFT))
    cover = F.least(F.lit(1.0), F.col("votes") / enough)
    spans = spans.select("*", F.coalesce(found, F.lit(False)).alias("found"), cover.alias("cover"))
    base = F.col("found") & F.col("base")

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"),
                 F.max(F.when(base, F.col("first"))).alias("last_word"), joined(base).alias("base_labels"),
                 joined(F.col("found")).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("found"), F.col("cover"))), F.lit(0.0)).alias("score"))
            .drop("row"))


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(documents(spark, folder))
