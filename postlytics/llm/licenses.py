"""Licence notices in documents, found by MinHash bands over overlapping windows of text.

One hash function deals all shingles over ``BANDS`` bands. In every window of a
document the smallest hash of a band stands for the band, as it does in a
template; a window and a template with an equal band value are candidates. A
window has at most ``2 * STEP`` shingles, so a shingle that both share is hidden
by a smaller one of its band with a probability below 2 * STEP / BANDS, 0.1 %.
Every notice of fewer than ``STEP`` shingles lies inside some window as a whole.
Bands that no template uses can match nothing and are not computed. Candidates
are verified by exact containment of the template's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.shingles import contained, item_shingles, shingles, sizes_of, words
from postlytics.llm.storage import stored

BANDS = 1 << 16
#: Shingles from one window to the next; a window is two steps long.
STEP = 32

def _header(name: str, version: str) -> str:
    """The usual file header of a GNU licence, cut so short that another name or version leaves less than 80 %."""
    return f"terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License"


#: Licence (SPDX identifier) and a wording by which documents state it.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Licensed under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "Available under the MIT License"),
    ("MIT", "Under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    # This sentence opens all BSD licences and does not tell which one follows.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "provided with the distribution. This software is provided"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "with the distribution. Neither the name of"),
    ("BSD-3-Clause", "with the distribution. 3. The name of"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("GPL-3.0", _header("General Public License", "3")),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-2.0", _header("General Public License", "2")),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _header("Lesser General Public License", "3")),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _header("Lesser General Public License", "2.1")),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _header("Affero General Public License", "3")),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-4.0", "creativecommons.org/licenses/by/4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-SA-4.0", "creativecommons.org/licenses/by-sa/4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-4.0", "creativecommons.org/licenses/by-nc/4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as (license, text)."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def license_matches(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(document id, ``license``, ``share``): documents that hold 80 % or more of a template's distinct shingles.

    ``templates`` has columns license and text; several templates of one licence
    count as one find, with the largest share. Shingles have five words, without case
    and punctuation. Texts without words, or NULL, match nothing. Repeated rows
    give one row. Other columns are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = templates.select(F.struct("license", "text").alias("item"), "text")
    items = item_shingles(named)
    band = F.pmod("hash", F.lit(BANDS))
    signatures = stored(items.groupBy("item", "size", band.alias("band")).agg(F.min("hash").alias("hash")), "licenses")
    used = stored(signatures.select("size", "band").distinct(), "licenses")
    cut = docs.select("id", F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words"))
    found = None
    for size in sizes_of(items):
        rows = shingles(cut, size, "id", "digest").select("id", "digest", "at", F.xxhash64("shingle").alias("hash"))
        rows = rows.withColumn("band", band).join(used.where(F.col("size") == size), "band")
        step = F.floor(F.col("at") / STEP)
        windows = rows.withColumn("window", F.explode(F.array(step - 1, step))).groupBy(
            "id", "digest", "window", "band"
        ).agg(F.min("hash").alias("hash"))
        part = windows.join(signatures.where(F.col("size") == size), ["band", "hash"]).select("id", "item")
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.limit(0).select("id", F.lit(None).cast(items.schema["item"].dataType).alias("item"))
    matches = contained(docs, stored(found.distinct(), "licenses"), items)
    return matches.groupBy("id", F.col("item.license").alias("license")).agg(F.max("share").alias("share")).withColumnRenamed(
        "id", id_col
    )
