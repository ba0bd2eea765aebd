"""Document fingerprints by winnowing, in Spark's own functions.

A text's words are hashed, every ``GRAM`` neighbouring hashes are rolled into one, and of every
``WINDOW`` neighbouring grams the lowest is kept, the rightmost of equals. Two texts that share a
run of at least ``GRAM + WINDOW - 1`` words therefore keep a common hash, wherever the run stands.
What counts as a word depends on nothing but the characters next to it (see ``words``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 4
# A kept gram is one long: 32 bits of hash, then the position counted down, so that the lowest
# number is the lowest hash and, among equal ones, the rightmost.
POSITIONS = (1 << 31) - 1
# Characters of scripts that put no spaces between words: Thai, Lao, Tibetan and Burmese, Khmer,
# Japanese syllables and Chinese characters with their punctuation and full-width forms.
SPACELESS = (
    r"\u0E00-\u109F\u1780-\u17FF\u3000-\u312F\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF00-\uFF9F"
    r"\x{20000}-\x{3FFFF}"
)
# Every word is read as all its overlapping strings of ``PART`` characters, a shorter one as it is. Few
# words are longer, but encoded data and minified code are: so a passage cut from them keeps its strings.
PART = 24


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters between white space, cut further where they aren't single words.

    Each character of a spaceless script is a word of its own, and a run over ``PART`` characters
    gives one at each character, so that equal passages give equal words in any surroundings.
    """
    mixed = F.regexp_extract_all(text, F.lit(rf"[{SPACELESS}]|[^\s{SPACELESS}]+"), F.lit(0))
    found = F.when(text.rlike(f"[{SPACELESS}]"), mixed).otherwise(F.split(text, r"\s+"))

    def too_long(word: Column) -> Column:
        return F.length(word) > PART

    def parts(word: Column) -> Column:
        every = F.regexp_extract_all(word, F.lit(f"(?s)(?=(.{{{PART}}}))"), F.lit(1))
        return F.when(too_long(word), every).otherwise(F.array(word))

    def cut(found: Column) -> Column:
        return F.when(F.exists(found, too_long), F.flatten(F.transform(found, parts))).otherwise(found)

    return F.array_remove(let(found, cut), "")


def beside(values: Column, distance: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with the one ``distance`` after it (null past the end)."""
    return let(values, lambda own: F.zip_with(own, F.slice(own, distance + 1, F.size(own)), merge))


def whole_spans(values: Column, span: int) -> Column:
    """Only the values whose span ends inside the text, but at least the first."""
    return let(values, lambda own: F.slice(own, 1, F.greatest(F.size(own) - span + 1, F.lit(1))))


def selected_grams(text: Column) -> Column:
    """The kept grams of a text in order, each packed into one long."""
    hashes = F.transform(words(text), lambda word: F.xxhash64(word))
    for _ in range(GRAM - 1):  # each pass rolls one more word into every hash
        hashes = beside(hashes, 1, lambda one, after: F.xxhash64(one, after))
    grams = F.transform(
        whole_spans(hashes, GRAM),
        lambda gram, at: F.shiftleft(F.shiftright(gram, 32), 31).bitwiseOR(F.lit(POSITIONS) - at),
    )
    lowest, covered = grams, 1
    while covered < WINDOW:
        step = min(covered, WINDOW - covered)
        lowest, covered = beside(lowest, step, lambda one, after: F.least(one, after)), covered + step
    return F.array_distinct(whole_spans(lowest, WINDOW))


def gram_hashes(grams: Column) -> Column:
    return F.transform(grams, lambda gram: F.shiftright(gram, 31).cast("int"))


def gram_positions(grams: Column) -> Column:
    """The word at which each kept gram starts, from zero."""
    return F.transform(grams, lambda gram: (F.lit(POSITIONS) - gram.bitwiseAND(POSITIONS)).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all of two fingerprints; two empty ones are alike."""
    either = F.size(F.array_union(one, other))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / either)


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of the kept grams of every document.

    Null, empty and blank texts keep none. A text of fewer than ``GRAM`` words keeps one gram.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    grams = selected_grams(F.coalesce("text", F.lit(""))).alias("grams")
    return documents.select("doc_id", grams).select(
        "doc_id", gram_hashes(F.col("grams")).alias("hashes"), gram_positions(F.col("grams")).alias("positions")
    )


def in_blocks(documents: DataFrame) -> DataFrame:
    """Documents dealt by ``doc_id`` into blocks that each hold their last document's successor.

    Blocks are ranges of ids with about equally many documents, eight per shuffle partition.
    Each also borrows (``borrowed``) the first document of the block after it in descending
    order, the last block that of the first. So every document meets its successor in one
    shuffle of the texts, without one task that sorts them all.
    """
    spark = documents.sparkSession
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double"))
    cuts = documents.agg(F.percentile_approx("id", [n / blocks for n in range(1, blocks)], 100 * blocks)).first()[0]
    splits = [-float("inf"), *sorted({0.0, *(cuts or [])}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="id", outputCol="block").transform(documents)
    dealt = dealt.withColumn("block", F.col("block").cast("int"))
    firsts = sorted(dealt.groupBy("block").agg(F.max("id")).collect(), reverse=True)
    lenders = [(first, before[0]) for before, (_, first) in zip(firsts[-1:] + firsts[:-1], firsts, strict=True)]
    lent = spark.createDataFrame(lenders, "id double, to int")
    copies = F.array(
        F.struct(F.col("block"), F.lit(False).alias("borrowed")), F.struct(F.col("to").alias("block"), F.lit(True).alias("borrowed"))
    )
    copies = F.filter(copies, lambda copy: copy["block"].isNotNull())
    placed = dealt.join(F.broadcast(lent), "id", "left").withColumn("copy", F.explode(copies))
    return placed.select("doc_id", "text", "copy.block", "copy.borrowed")


def edit_resistance(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one, for every document.

    The edit replaces the last half of the text's characters (rounded down) by as many from the
    start of the next document, or all it has; the next is that with the next smaller ``doc_id``,
    and after the last comes the first. ``near_edited`` and ``near_next`` are the fingerprint's
    likeness to the edited text's and to the next document's. Null texts are empty, null ids come
    last, equal ids are ordered by text; an empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = in_blocks(texts).repartition("block").withColumn("hashes", gram_hashes(selected_grams(F.col("text"))))
    order = Window.partitionBy("block").orderBy("borrowed", F.desc("doc_id"), "text")
    paired = printed.withColumns({"next_text": F.lead("text").over(order), "next_hashes": F.lead("hashes").over(order)})
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    compared = paired.where("not borrowed").select("*", edited.alias("edited"))
    compared = compared.withColumn("edited_hashes", gram_hashes(selected_grams(F.col("edited"))))
    return compared.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *(F.array_join(F.col(of).cast("array<string>"), " ").alias(name)
          for of, name in (("hashes", "fingerprint"), ("edited_hashes", "edited_fingerprint"))),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
