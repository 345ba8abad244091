"""Collocations: phrases whose words stand together more often than apart.

Every shard of the corpus counts its word sequences in a counting quotient
filter: the words' numbers are packed into one key, which an invertible
permutation turns into a quotient and a remainder. The filter holds the
remainder in full beside each count, so it loses nothing, and it is sorted by
quotient, so filters of different shards are merged by adding equal entries.

A phrase is at most as frequent as its parts. Words that are too rare are left
out from the start, and longer phrases are counted only where their parts may
be frequent, as a table of fixed size tells by their quotients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.operators.preview import number_rows
from revtrail.workspace import ensure_checkpoint_dir, fresh_folder

# Bytes of text that a shard counts together.
SHARD = 1 << 23
# Entries of a filter that are handed on at once.
ENTRIES = 1 << 18
# Of a quotient, the first bits that the table of frequent phrases goes by.
TABLE_BITS = 27
PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
CUTS = bytes.maketrans(PUNCTUATION + b"\t", b"\n" * len(PUNCTUATION) + b" ")
# Stands between pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"
# Odd factors of the permutation.
FACTORS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
FILTER = "lang string, quotient long, remainder long, n long"


def scramble(keys: np.ndarray, back: bool = False) -> np.ndarray:
    """An invertible permutation of the 64-bit numbers that keeps 0, or its inverse."""
    half, keys = np.uint64(33), keys.copy()
    for factor in reversed(FACTORS) if back else FACTORS:
        if back:
            keys *= np.uint64(pow(factor, -1, 1 << 64))
        keys ^= keys >> half
        if not back:
            keys *= np.uint64(factor)
    return keys


def pack(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of sequences of two to four word numbers from 1 to 2^32 - 1."""
    first, second, *rest = [w.astype(np.uint64) for w in words]
    wide = np.uint64(32)
    remainder = np.zeros_like(first)
    for word in rest:
        remainder = remainder << wide | word
    return scramble(first << wide | second) ^ scramble(remainder), remainder


def unpack(quotient: np.ndarray, remainder: np.ndarray) -> list[np.ndarray]:
    """The four word numbers, 0 where a sequence has no more."""
    low, wide = np.uint64(0xFFFFFFFF), np.uint64(32)
    head = scramble(quotient ^ scramble(remainder), back=True)
    third, fourth = remainder >> wide, remainder & low
    short = third == 0
    return [head >> wide, head & low, np.where(short, fourth, third), np.where(short, 0, fourth)]


def merge(quotient: np.ndarray, remainder: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """A sorted filter of the entries, those of equal keys added."""
    order = np.argsort(quotient)
    q, r = quotient[order], remainder[order]
    if ((q[1:] == q[:-1]) & (r[1:] != r[:-1])).any():
        order = np.lexsort((remainder, quotient))
        q, r = quotient[order], remainder[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (r[1:] != r[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(q))) if n is None else np.add.reduceat(n[order], starts)
    return q[starts], r[starts], counts


def _numbered_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shards of each language's texts: their distinct words with counts, and the words in order as places in that list."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def shard(lang: str, data: bytes) -> pd.DataFrame:
        words = np.array(data.replace(b"\n", b" " + BREAK + b" ").split(b" "), object)
        places, distinct = pd.factorize(words[words != b""])
        counts = np.bincount(places, minlength=len(distinct))
        distinct = distinct.tolist()
        if BREAK in distinct:
            at = distinct.index(BREAK)
            counts[at] = 0
            distinct[at] = b""
        return pd.DataFrame({"lang": [lang], "words": [[w.decode() for w in distinct]], "counts": [counts], "places": [zstandard.compress(places.astype("<i4").tobytes())]})

    def shards() -> Iterator[pd.DataFrame]:
        for lang, texts in held.items():
            data, start = b"\n".join(texts), 0
            while start < len(data):
                stop = data.rfind(b"\n", start, start + SHARD) if len(data) - start > SHARD else len(data)
                if stop <= start:
                    stop = data.find(b"\n", start + SHARD)
                stop = stop if stop > 0 else len(data)
                if (part := data[start:stop]).strip(b" \n"):
                    yield shard(lang, part)
                start = stop + 1

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            data = text.encode().lower().translate(CUTS)
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size >= SHARD:
                yield from shards()
                held, size = {}, 0
    yield from shards()


def _with_numbers(shards: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words (lang, word, n, id), and each shard's words in order as their ids, 0 for others and breaks."""
    spark = shards.sparkSession
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).select(
        "shard", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n")
    ).where("n > 0")
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    dictionary = number_rows(frequent, ["lang", "word"]).withColumnRenamed("position", "id").checkpoint()
    known = (
        words.join(dictionary.drop("n"), ["lang", "word"])
        .groupBy("shard")
        .agg(F.collect_list("place").alias("known"), F.collect_list("id").alias("ids"))
    )

    @F.pandas_udf("binary")
    def renumbered(places: pd.Series, known: pd.Series, ids: pd.Series) -> pd.Series:
        def one(places: bytes, known: np.ndarray, ids: np.ndarray) -> bytes:
            old = np.frombuffer(zstandard.decompress(places), "<i4")
            if len(ids) and max(ids) >> 32:
                raise ValueError("more than 2^32 frequent words")
            new = np.zeros(old.max() + 1, "<u4")
            new[known] = ids
            return zstandard.compress(new[old].tobytes())

        return pd.Series(map(one, places, known, ids))

    numbered = shards.select("shard", "lang", "places").join(known, "shard").select("lang", renumbered("places", "known", "ids").alias("ids"))
    return dictionary, _written(numbered, "numbered-words")


def _written(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a compressed table in the shared folder."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _slots(phrases: DataFrame) -> np.ndarray:
    """A table of fixed size, marked where the first bits of a phrase's quotient point."""
    # Bitmap functions count from 1, and their buckets hold 2^15 positions.
    slot = F.shiftrightunsigned("quotient", 64 - TABLE_BITS) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in rows.toLocalIterator():
        first = (row["at"] - 1) << 12
        table[first : first + (1 << 12)] = np.frombuffer(row["bits"], np.uint8)
    return table


def count_phrases(numbered: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, words (ids) and n of every sequence of two to `longest` words that occurs `least` times or more."""
    spark, found, table = numbered.sparkSession, None, None
    for length in range(2, longest + 1):

        def counted(batches: Iterator[pd.DataFrame], length: int = length, table=table) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, data in zip(batch["lang"], batch["ids"]):
                    ids = np.frombuffer(zstandard.decompress(data), "<u4")
                    at = np.flatnonzero(ids[: max(len(ids) - length + 1, 0)])
                    for k in range(1, length):
                        at = at[ids[at + k] > 0]
                    if table is not None:
                        for k in (0, 1):
                            part = pack([ids[at + k + i] for i in range(length - 1)])[0] >> np.uint64(64 - TABLE_BITS)
                            at = at[table.value[part >> np.uint64(3)] >> (part & np.uint64(7)).astype(np.uint8) & 1 > 0]
                    if len(at):
                        q, r, n = merge(*pack([ids[at + i] for i in range(length)]))
                        for i in range(0, len(q), ENTRIES):
                            own = slice(i, i + ENTRIES)
                            yield pd.DataFrame({"lang": lang, "quotient": q[own].view(np.int64), "remainder": r[own].view(np.int64), "n": n[own]})

        filters = numbered.mapInPandas(counted, FILTER)
        merged = filters.groupBy("lang", "quotient", "remainder").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()
        found = merged if found is None else found.union(merged)
        if length < longest:
            table = spark.sparkContext.broadcast(_slots(merged))

    @F.pandas_udf("array<long>")
    def words(quotient: pd.Series, remainder: pd.Series) -> pd.Series:
        ids = unpack(quotient.to_numpy().view(np.uint64), remainder.to_numpy().view(np.uint64))
        return pd.Series([[w for w in row if w] for row in zip(*(i.tolist() for i in ids))], dtype=object)

    return found.select("lang", words("quotient", "remainder").alias("words"), "n")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.slice("words", start, length)


def scored_phrases(phrases: DataFrame, dictionary: DataFrame, scale: int = 2_000_000, absorbed: int = 80) -> DataFrame:
    """lang, words, a, l, r and score of the phrases that no longer one stands for.

    The score is that of a phrase's weakest cut: `scale` x a over the counts of both parts. A
    phrase goes if a longer one that holds it has at least `absorbed` percent of its count.
    """
    counts = phrases.union(dictionary.select("lang", F.array("id"), "n"))
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("lang"), F.col("words").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr(f"cast(cast({scale} as decimal(10, 0)) * cast(a as decimal(19, 0)) div (l + r) as long)")
    weakest = F.min(F.struct(exact.alias("score"), "k", "l", "r", "a")).alias("cut")
    scored = cuts.groupBy("lang", "words").agg(weakest).select("lang", "words", "cut.a", "cut.l", "cut.r", "cut.score")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: F.slice("words", start, length)),
        )
    )
    held = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "n")
    held = held.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    outgrown = F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * absorbed, F.lit(False))
    return scored.join(held, ["lang", "words"], "left").where(~outgrown).drop("longer")


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2_000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's `top` phrases of two to `longest` words.

    Words stand between blanks, in texts with A-Z in lower case; no phrase
    crosses punctuation or a line's end. `a` counts the phrase, `l` and `r` the parts of its weakest cut,
    and `n` all words of the language. Ties go to the more frequent phrase, then by
    code points. A null text counts as empty and a null lang as `und`; repeated rows count again,
    and languages without frequent phrases have no rows.
    """
    if not 2 <= longest <= 4:
        raise ValueError("longest must lie between 2 and 4")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = texts.mapInPandas(_numbered_shards, "lang string, words array<string>, counts array<long>, places binary")
    shards = _written(shards.withColumn("shard", F.monotonically_increasing_id()), "word-shards")
    dictionary, numbered = _with_numbers(shards, least)
    phrases = count_phrases(numbered, longest, least).checkpoint()
    best_first = [F.col("score").desc(), F.col("a").desc()]
    scored = scored_phrases(phrases, dictionary)
    best = scored.withColumn("near", F.rank().over(Window.partitionBy("lang").orderBy(*best_first))).where(F.col("near") <= top).drop("near")
    named = (
        best.select("*", F.posexplode("words").alias("place", "id"))
        .join(dictionary.select("id", "word"), "id")
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("named"))
        .withColumn("phrase", F.array_join("named.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(*best_first, "phrase")
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
