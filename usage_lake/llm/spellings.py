"""Groups of spelling variants: words one letter apart, and the form that each belongs to.

All words are put into two tries, one from their first and one from their last letter,
whose nodes have numbers. A word without one of its letters is then a pair of integers,
the node before the gap and the one after it. Words that share a pair differ in that one
letter; a word whose two ends meet in the pair is the one that lacks it. So equal pairs
give exactly the words that one insertion, deletion or replacement separates.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, stored
from .words import FOLDED, text_batches

#: Latin letters up to U+00FF, after A-Z are lowered.
RUN = re.compile("[a-zÀ-ÿ]+")
#: One in so many runs loses a letter, as a typing error would drop it.
DROPS = 199
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
#: Counts that a task holds before it passes them on.
HELD_WORDS = 200_000
#: Nodes of up to this depth are numbered by their letters, of eight bits each.
PACKED = 7


def count_words(docs: DataFrame, drops: int = DROPS) -> DataFrame:
    """``word`` and ``n``, its occurrences in the whole texts of ``docs``.

    Where ``drops`` divides the checksum of document and word, the word counts without one of
    its letters, which adds the same misspellings on every run. A NULL ``doc_id`` is written as
    nothing there. Tasks count first, so a frequent word is a few rows in the shuffle.
    """

    def count(batches):
        counts = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch, texts in text_batches(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                if not text:
                    continue
                seed = zlib.crc32(b"%s:" % (b"" if doc is None else str(doc).encode()))
                # Only ASCII letters change case, so this leaves other characters whole.
                for word, n in Counter(RUN.findall(text.translate(FOLDED.table).decode())).items():
                    mark = zlib.crc32(word.encode(), seed)
                    if mark % drops == 0:
                        word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
                    counts[word] += n
                if len(counts) >= HELD_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trie(words: DataFrame) -> DataFrame:
    """``id`` and the numbers of the trie ``nodes`` on the path of each ``word``, root first.

    A shallow node is numbered by its letters behind a leading 1, deep ones below zero by a
    dictionary. Very long paths stand in it as digests, so no word takes more than its length.
    """
    length = F.char_length("word")
    letters = F.transform(F.sequence(F.lit(0), F.least(length, F.lit(PACKED))), lambda i: F.conv(
        F.concat(F.lit("1"), F.hex(F.encode(F.substring("word", F.lit(1), i), "ISO-8859-1"))), 16, 10).cast("long"))
    path = F.substring("word", F.lit(1), F.col("depth"))
    deep = stored(words.where(length > PACKED).select("id", "word", F.explode(F.sequence(F.lit(PACKED + 1), length)).alias("depth"))
                  .select("id", "depth", F.when(F.col("depth") <= 40, path).otherwise(F.sha2(path, 256)).alias("path")), "trie-paths")
    numbers = stored(deep.select("depth", "path").distinct().withColumn("node", -1 - F.monotonically_increasing_id()), "trie-nodes")
    tails = (deep.join(numbers, ["depth", "path"]).groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("tail")))
    return words.join(tails, "id", "left").select(
        "id", F.concat(letters, F.coalesce("tail.node", F.array().cast("array<long>"))).alias("nodes"))


#: What a word is to a pair of nodes: it fills the gap with a letter that repeats the one before,
#: with another letter, or it has no gap there.
_REPEAT, _GAP, _WHOLE = 0, 1, 2


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``id``, ``word``, ``n``) with near words their number ``n_near``
    and ``best``, the ``n`` and ``id`` of the most frequent, of equal ones that with the largest id.

    Words that share a pair of nodes differ by a letter in one place, so they are at most as
    many as the alphabet has letters, and each looks through the others where they meet. A letter
    missing from a row of equal ones counts where the row begins.
    """
    nodes = words.join(_trie(words).withColumnRenamed("nodes", "before"), "id").join(
        _trie(words.select("id", F.reverse("word").alias("word"))).select("id", F.reverse("nodes").alias("after")), "id")

    def letter(i: Column) -> Column:
        return F.substring("word", i + 1, F.lit(1))

    gaps = F.transform(F.sequence(F.lit(0), F.char_length("word") - 1), lambda i: F.struct(
        F.get("before", i).alias("before"), F.get("after", i + 1).alias("after"),
        F.when((i > 0) & (letter(i) == letter(i - 1)), _REPEAT).otherwise(_GAP).alias("as")))
    joints = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda i: F.struct(
        F.get("before", i).alias("before"), F.get("after", i).alias("after"), F.lit(_WHOLE).alias("as")))
    pairs = (nodes.select("n", "id", F.explode(F.concat(gaps, joints)).alias("pair"))
             .groupBy("pair.before", "pair.after").agg(F.collect_list(F.struct("n", "id", "pair.as")).alias("words"))
             .where(F.size("words") > 1))

    def near(x: Column, y: Column) -> Column:
        both_fill = (x["as"] < _WHOLE) & (y["as"] < _WHOLE)
        return (x["id"] != y["id"]) & (both_fill | (x["as"] + y["as"] == _GAP + _WHOLE))

    others = F.filter("words", lambda x: near(x, F.col("one")))
    return (pairs.select("words", F.explode("words").alias("one")).select("one.id", others.alias("near"))
            .where(F.size("near") > 0)
            .groupBy("id").agg(F.sum(F.size("near")).alias("n_near"),
                               F.max(F.array_max(F.transform("near", lambda x: F.struct(x["n"], x["id"])))).alias("best")))


def _last_forms(links: DataFrame) -> DataFrame:
    """``id`` and the ``root`` at the end of its links to the next ``form``. Every round lets
    each link skip as many again."""
    links = stored(links.select("id", F.col("form_id").alias("root")), "form-links")
    while True:
        links = stored(links.join(links.toDF("root", "further"), "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "form-links")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The form of each of ``words`` (distinct ``word``, ``n``), in letters up to U+00FF.

    Words are near if one inserted, deleted or replaced letter separates them. ``form`` is the
    near word of largest ``n``, the first in order of code points if several have it, and NULL
    unless its ``n`` is ``ratio`` times the word's. ``root`` is the last of the forms that follow
    from a word, or the word itself. ``n_near`` counts its near words.
    """
    ordered = words.select("word", "n").orderBy("word").withColumn("id", -F.monotonically_increasing_id())
    ordered = stored(ordered, "words")
    found = stored(ordered.join(near_words(ordered), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("form")), "near-words")
    roots = _last_forms(found.where("form is not null").select("id", F.col("form.id").alias("form_id")))
    names = ordered.select("id", "word")
    return (found.join(roots, "id", "left").join(names.toDF("root", "root_word"), "root", "left")
            .withColumn("form_id", F.col("form.id")).join(names.toDF("form_id", "form_word"), "form_id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", F.col("form.n").alias("form_n")))


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the frequent longer words of all ``documents``."""
    words = count_words(documents(spark, root)).where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    return spelling_variants(words)
