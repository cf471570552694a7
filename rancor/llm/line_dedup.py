"""Drop lines that recur across documents, keeping each such line in one document.

Lines are exploded and hashed, and documents are counted for each hash. Only
hashes and positions are shuffled for that. The texts themselves move once, to
meet the list of positions that each of them loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import ascii_lower, row_key, stored, strip_ascii


def _long_lines(text: Column, min_chars: int) -> Column:
    """Position and 128-bit key hash of each line whose key has at least ``min_chars`` code points."""
    keys = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("position"), strip_ascii(ascii_lower(line)).alias("key")))
    return F.transform(F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars), lambda x: F.struct(
        x["position"].alias("position"),
        F.struct(F.xxhash64(x["key"]).alias("a"), F.xxhash64(F.lit(1), x["key"]).alias("b")).alias("hash")))


def without_lines(lines: Column, dropped: Column) -> Column:
    """Join the lines whose positions are not in the sorted array ``dropped``, in linear time."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(-1)), dropped)
    flags = F.array_join(F.zip_with(ends, starts, lambda end, start: F.repeat(F.lit("0"), end - start - 1)), "1")
    kept = F.zip_with(lines, F.split(flags, ""), lambda line, flag: F.when(flag == "0", line))
    return F.array_join(kept, "\n")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Rewrite ``text`` without recurring lines; add ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. A key of at least ``min_chars`` code points that occurs in at
    least ``min_docs`` documents keeps its lines only in the document with the
    largest id; there all of them stay. Other lines stay in order.

    Every row is a document: rows that repeat an id count separately, and all
    rows with the largest id keep the line. Null ids rank lowest. A null or
    empty text is one empty line and becomes ``''``. Input columns called
    ``n_lines`` or ``n_dropped`` are replaced; all others are returned.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = _long_lines(content, min_chars)
    frequent = (docs.select(F.col(doc_id).alias("id"),
                            F.explode(F.array_distinct(F.transform(lines, lambda x: x["hash"]))).alias("hash"))
                .groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                .filter(F.col("n") >= min_docs).select("hash", "keeper"))
    # Written, so that Spark can split a line that very many documents hold in the join below.
    frequent = stored(frequent, "frequent-lines")
    dropped = (docs.select(row_key(docs, doc_id, text).alias("__row"), F.explode(lines).alias("line"))
               .select("__row", "line.position", "line.hash")
               .join(frequent, "hash")
               .filter(~F.col("__row.id").eqNullSafe(F.col("keeper")))
               .groupBy("__row").agg(F.sort_array(F.collect_set("position")).alias("__dropped")))
    split = F.split(content, "\n")
    return (docs.withColumn("__row", row_key(docs, doc_id, text))
            .join(dropped, "__row", "left")
            .withColumns({
                "n_lines": F.size(split).cast("long"),
                "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
                text: F.when(F.col("__dropped").isNull(), content).otherwise(without_lines(split, F.col("__dropped"))),
            })
            .drop("__row", "__dropped"))
