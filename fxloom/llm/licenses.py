"""Find licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines, list numbers and spelling; after taking those away they are the same
words.  A licence fills whole lines of a document, anywhere in it.  Where a line
starts with the first words of a known licence, the words from there on, as many as the
licence has, are hashed, and the digests are joined with those of the known licences.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.sources.tables import read_table

FIRST_WORDS = 3
TITLE_WORDS = 8  # at most, one of them "license"
MOST_LICENSES = 20_000  # known texts, whose first words every task holds
WORDS = re.compile(r"[^\W_]+|\n")
# Comment signs and list numbers at the start of a line, and whole lines of copyright (the word with a sign or a year).
IGNORED = re.compile(r"^[ \t#*/;-]*(?:(?:copyright[ \t]+(?:\(c\)|©|\d{4})|\(c\)|©|all rights reserved)[^\n]*$|\(?\d{1,2}[.)][ \t])?", re.M)

# Spellings that the licence-matching guidelines treat as the same word (variant: standard).
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "authorise": "authorize", "authorised": "authorized", "behaviour": "behavior",
    "favour": "favor", "honour": "honor", "fulfil": "fulfill", "judgement": "judgment",
    "organisation": "organization", "recognise": "recognize", "whilst": "while", "wilful": "willful",
}

# Passages that several of the texts below share.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""
GPL_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""

# Licences and the notices that stand for them: (identifier, text).
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"""{BSD_CONDITIONS}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

{BSD_DISCLAIMER}"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("GPL-3.0", f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

{GPL_WARRANTY}"""),
    ("GPL-2.0", f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.

{GPL_WARRANTY}"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical(text: str | None) -> tuple[list[str], list[int]]:
    """The words that count, lower-case and in one spelling, and where lines with words start."""
    words, lines = [], [0]
    for found in WORDS.findall(IGNORED.sub("", (text or "").lower()).replace("noninfringement", "non infringement")):
        if found != "\n":
            words.append(SPELLINGS.get(found, found))
        elif lines[-1] < len(words):
            lines.append(len(words))
    return words, lines


def digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """license and text of common licences and notices, and of the full texts in a folder, files named for their licence."""
    known = spark.createDataFrame(KNOWN, "license string, text string")
    if folder is None:
        return known
    name = F.regexp_replace(F.element_at(F.split("_metadata.file_name", "/"), -1), r"\.txt$", "")
    return known.union(spark.read.text(folder, wholetext=True).select(name, "value"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, licenses (sorted) found in it, and whole_text, whether it is a licence and no more than a title line.

    `known` has license and text; texts of fewer than three words are left out.
    Null or empty documents have no licence.  Rows are judged one by one, so
    repeated rows each get their result."""
    texts = known.select("license", "text").limit(MOST_LICENSES + 1).collect()
    if len(texts) > MOST_LICENSES:
        raise ValueError(f"more than {MOST_LICENSES} known licence texts")
    lengths, digests = defaultdict(set), set()
    for name, text in texts:
        words = canonical(text)[0]
        if len(words) >= FIRST_WORDS:
            lengths[tuple(words[:FIRST_WORDS])].add(len(words))
            digests.add((name, digest(words)))

    def look(text: str | None) -> list[dict]:
        words, lines = canonical(text)
        ends = {*lines, len(words)}
        title = lines[1] if len(lines) > 1 and lines[1] <= TITLE_WORDS and "license" in words[:lines[1]] else 0
        return [{"digest": digest(words[a:a + n]), "whole": a in (0, title) and a + n == len(words)} for a in lines
                for n in lengths.get(tuple(words[a:a + FIRST_WORDS]), ()) if a + n in ends]

    @F.pandas_udf("array<struct<digest: string, whole: boolean>>")
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([look(text) for text in texts])

    runs = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), candidates("text").alias("runs"))
            .select("doc_id", "row", F.explode_outer("runs").alias("run")).select("doc_id", "row", "run.*"))
    found = runs.join(docs.sparkSession.createDataFrame(sorted(digests), "license string, digest string"), "digest", "left")
    return (found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_set("license")).alias("licenses"),
        F.coalesce(F.max(F.col("whole") & F.col("license").isNotNull()), F.lit(False)).alias("whole_text")).drop("row"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences that every document states."""
    return find_licenses(read_table(spark, sf_dir, "documents"), known_licenses(spark))
