"""Remove lines that nearly repeat an earlier line of the corpus.

An exact similarity join over the lines' sets of words, in DataFrame operations alone.  Words are
ordered from rare to common.  Two sets with a Jaccard similarity of at least ``t`` share a word
among the first ``n - ceil(t n) + 1`` of each, so only those words are joined; the sets' sizes and
the words' places rule out most pairs that meet, and the rest are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import written

#: Word counts are kept for this many hashes; words that share one count as equally common.
COUNTED_HASHES = 1 << 16
#: Bits of a filter for keys; keys that it lets through by chance are dropped by the join after it.
FILTER_BITS = 1 << 24
#: Rare words of a line by which it looks for the earliest line like it, before all others.
SETTLING_WORDS = 3
#: Sets of more words than this have 128 bits to tell them apart, all others 64.
LARGE_SET = 64
#: White space between words other than the space itself.
WHITE_SPACE = "\t\r\x0b\x0c"
LINE = ["doc_id", "version", "line_no"]


def _key_filter(keys: DataFrame, *columns: str) -> Column:
    """Whether a row's ``columns`` may be among those of ``keys``: never false for one that is."""
    slot = F.xxhash64(*columns).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = keys.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("w")).agg(F.expr("bit_or(shiftleft(1L, cast(s & 63 AS int)))").alias("b"))
    every = keys.sparkSession.range(FILTER_BITS // 64).join(written(words, "filter"), F.col("id") == F.col("w"), "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("b", F.lit(0)).alias("b"))))
    bits = every.agg(F.transform(ordered, lambda p: p["b"])).scalar()
    return F.getbit(F.get(bits, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1


def _spaced(text: Column) -> Column:
    """``text`` with spaces for all white space but line breaks.  Most texts have no other, which is quick to see."""
    other = reduce(Column.__or__, (F.contains(text, F.lit(c)) for c in WHITE_SPACE))
    return F.when(other, F.regexp_replace(text, f"[{WHITE_SPACE}]", " ")).otherwise(text)


def _slot(word: Column) -> Column:
    return F.hash(word).bitwiseAND(F.lit(COUNTED_HASHES - 1))


def _word_levels(docs: DataFrame) -> Column:
    """How common words are, by hash: an array with two steps to a doubling, in the top bits of a long."""
    words = docs.select(F.explode(F.split(F.replace(_spaced(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("w"))
    counts = words.groupBy(_slot(F.col("w")).alias("slot")).agg(F.count("*").alias("n"))
    levels = ["0"] * COUNTED_HASHES
    for slot, level in counts.select("slot", F.floor(F.log2("n") * 2)).collect():  # as many rows at any size
        levels[slot] = str(level << 56)
    return F.split(F.lit(",".join(levels)), ",").cast("array<bigint>")


def _word_hashes(line: Column) -> Column:
    """The set of words of a line of :func:`_lines`, as hashes."""
    return F.array_remove(F.array_distinct(F.transform(F.split(line, " "), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _turned_bits(words: Column, half: bool = False) -> Column:
    """64 bits, of which each word turns one over: sets differ in at least as many words as these in bits.

    With ``half``, only words whose hash has the bit after those that choose the place turn one over.
    """

    def turned(found: Column, w: Column) -> Column:
        one = F.shiftright(w, 6).bitwiseAND(F.lit(1)) if half else F.lit(1).cast("bigint")
        return found.bitwiseXOR(F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(words, F.lit(0).cast("bigint"), turned)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has a word, by its place, with spaces for all white space."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), _spaced(F.col("text")).alias("text"))  # once for a text, not for each line
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "")


def _word_sets(docs: DataFrame, similarity: float) -> DataFrame:
    """Every line's set of words: its size ``n``, a hash ``set``, the rarest words, ``prefix``, and bits.

    Each word turns one of 64 ``bits`` over.  In a large set, half of the words also turn over one of
    ``more``, so that these and ``bits`` without them are 128 bits.
    """
    levels = _word_levels(docs)

    def code(word: Column) -> Column:
        """How common the word is, then its hash: sorting by it puts rare words first."""
        level = F.coalesce(F.get(levels, _slot(word)), F.lit(0).cast("bigint"))
        return level.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))  # never null, which makes sorting faster

    n = F.size("codes")
    codes = F.array_remove(F.array_distinct(F.transform(F.split("line", " "), code)), code(F.lit("")))
    sets = _lines(docs).select(*LINE, F.sort_array(codes).alias("codes"))
    first_words = F.slice("codes", 1, n - F.ceil(n * similarity - 1e-9).cast("int") + 1)
    return sets.select(
        *LINE,
        n.alias("n"),
        F.xxhash64("codes").alias("set"),
        _turned_bits(F.col("codes")).alias("bits"),
        F.when(n > LARGE_SET, _turned_bits(F.col("codes"), half=True)).alias("more"),
        F.transform(first_words, lambda c: c.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("prefix"),
    )


def _room(a: str, b: str, similarity: float) -> Column:
    """In how many more words two sets could differ, by their sizes and bits, and still have the similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits, more = (F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in ("bits", "more"))
    differ = F.bit_count(more) + F.bit_count(bits.bitwiseXOR(more))  # null unless both sets are large
    return n + m - 2 * _least_shared(n, m, similarity) - F.coalesce(differ, F.bit_count(bits))


def _may_be_alike(a: str, b: str, similarity: float) -> Column:
    """Whether the sizes and bits of two sets allow the similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (n >= m * similarity - 1e-9) & (m >= n * similarity - 1e-9) & (_room(a, b, similarity) >= 0)


def _least_shared(n: Column, m: Column, similarity: float) -> Column:
    return F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-9)


def _later_of_alike(docs: DataFrame, firsts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``id`` of each ``later`` line of ``pairs`` that is alike in full to an ``earlier`` one."""
    pairs = written(pairs.select("earlier", "later").distinct(), "line-pairs")
    ids = pairs.select(F.explode(F.array("earlier", "later")).alias("id")).distinct()
    keys = written(firsts.join(ids, "id").select("id", *LINE), "candidates")
    texts = _lines(docs.where(_key_filter(keys, "doc_id"))).where(_key_filter(keys, *LINE)).alias("l")
    same = F.col("l.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("l.version") == F.col("k.version")) & (F.col("l.line_no") == F.col("k.line_no"))
    words = texts.join(keys.alias("k"), same).select("id", _word_hashes(F.col("line")).alias("words"))

    def quarter(k: int) -> Column:
        return F.filter("words", lambda w: F.shiftrightunsigned(w, 62) == k)

    sketch = F.array(*(_turned_bits(quarter(k)) for k in range(4)))
    # A row repeated in full gives its lines more than once, which changes no answer.
    words = written(words.select("id", "words", F.size("words").alias("n"), sketch.alias("sketch")), "candidate-lines")

    # Most pairs that aren't alike differ too much in 256 bits already; only the others meet with all their words.
    a, b = words.select("id", "n", "sketch").alias("a"), words.select("id", "n", "sketch").alias("b")
    differ = sum((F.bit_count(F.col("a.sketch")[k].bitwiseXOR(F.col("b.sketch")[k])) for k in range(4)), F.lit(0))
    close = differ <= F.col("a.n") + F.col("b.n") - 2 * _least_shared(F.col("a.n"), F.col("b.n"), similarity)
    pairs = pairs.join(a, F.col("earlier") == F.col("a.id")).join(b, (F.col("later") == F.col("b.id")) & close).select("earlier", "later")
    both = pairs.join(words.select("id", "words").toDF("earlier", "v"), "earlier").join(words.select("id", "words").toDF("later", "w"), "later")
    overlap = F.size(F.array_intersect("v", "w"))
    alike = overlap >= (F.size("v") + F.size("w") - overlap) * similarity - 1e-9
    return written(both.where(alike).select(F.col("later").alias("id")).distinct(), "alike-lines")


def _sharing_a_word(lines: DataFrame, similarity: float) -> DataFrame:
    """Keys of the ``earlier`` and the ``later`` of two lines that share a rare word and may be alike, where the later is open.

    The smaller of two sets has that word among fewer of its rarest than the larger one.  Those words are
    joined with themselves and with the others, so that every word is shuffled once.
    """
    rarest = (F.col("n") - _least_shared(F.col("n"), F.col("n"), similarity) + 1).cast("int")

    def words(skipped: Column, most: Column) -> DataFrame:
        found = lines.select("key", "n", "bits", "more", skipped.alias("skipped"), F.posexplode(F.slice("prefix", skipped + 1, most)).alias("at", "code"))
        return found.withColumn("at", F.col("at") + F.col("skipped")).drop("skipped")

    first, others = words(F.lit(0), rarest), words(rarest, F.size("prefix"))
    smaller = (F.col("s.n") < F.col("l.n")) | (F.col("s.n") == F.col("l.n")) & (F.col("s.key") < F.col("l.key"))
    earlier, later = F.least("s.key", "l.key"), F.greatest("s.key", "l.key")
    possible = F.least(F.col("s.n") - F.col("s.at"), F.col("l.n") - F.col("l.at"))  # if this is the first word they share
    enough = possible >= _least_shared(F.col("s.n"), F.col("l.n"), similarity)
    is_open = later.bitwiseAND(F.lit(1)) == 1
    meets = (F.col("s.code") == F.col("l.code")) & smaller & enough & is_open & _may_be_alike("s", "l", similarity)
    met = (first.alias("s").join(larger.alias("l"), meets) for larger in (first, others))
    return reduce(DataFrame.unionByName, (pairs.select(earlier.alias("earlier"), later.alias("later")) for pairs in met))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, version, line_no`` of every line of ``docs`` that is like an earlier one.

    Lines are in order of document id, then of their place in the text.  Two are alike when the
    Jaccard similarity of their sets of words is at least ``similarity``.  ``version`` is a hash of
    the text, which tells rows with the same id apart; rows repeated in full count once.
    """
    place = F.struct(*LINE)
    sets = written(_word_sets(docs, similarity), "line-sets")
    firsts = sets.groupBy("set").agg(F.min(F.struct(*LINE, "n", "bits", "more", "prefix")).alias("f")).select("set", "f.*")
    # Numbered in the lines' order, so that of two sets the one with the smaller id came first.
    firsts = written(firsts.orderBy(*LINE).select(F.monotonically_increasing_id().alias("id"), "*"), "first-lines")
    joined = firsts.where(F.col("n") >= (F.col("n") + 1) * similarity - 1e-9)  # smaller sets are only like their copies

    # Lines of a large group of near copies mostly match one of the earliest lines, one of each size, that have
    # one of a few of their rare words, chosen by hash.  For each such word only the closest by its bits is compared.
    few = joined.select("id", "n", "bits", "more", F.explode(F.slice(F.sort_array("prefix"), 1, SETTLING_WORDS)).alias("code"))
    heads = few.groupBy("code", "n").agg(F.min_by("bits", "id").alias("bits"), F.min_by("more", "id").alias("more"), F.min("id").alias("id"), F.count("*").alias("lines"))
    heads = written(heads.where("lines > 1"), "first-of-word")
    few = few.where(_key_filter(heads, "code"))
    meets = (F.col("t.code") == F.col("h.code")) & (F.col("h.id") < F.col("t.id"))
    near = few.alias("t").join(heads.alias("h"), meets & _may_be_alike("t", "h", similarity))
    closest = near.groupBy(F.col("t.id").alias("later"), "t.code").agg(F.max_by("h.id", _room("t", "h", similarity)).alias("earlier"))
    settled = _later_of_alike(docs, firsts, closest, similarity)

    # All others are compared with every earlier line that they share a rare word with.  The last bit of ``key``
    # says whether a line is still open.
    open_ids = joined.join(settled.withColumn("done", F.lit(True)), "id", "left")
    key = F.col("id") * 2 + F.col("done").isNull().cast("int")
    met = _sharing_a_word(open_ids.select(key.alias("key"), "n", "bits", "more", "prefix"), similarity)
    others = _later_of_alike(docs, firsts, met.select(F.shiftright("earlier", 1).alias("earlier"), F.shiftright("later", 1).alias("later")), similarity)

    alike = firsts.join(settled.unionByName(others), "id").select(*LINE)
    first = firsts.select("set", place.alias("first"))
    copies = sets.select(*LINE, "set").join(first, "set").where(place != F.col("first")).select(*LINE)
    return copies.unionByName(alike).distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that are like an earlier one, and ``n_removed``, how many went.

    An ``n_removed`` that ``docs`` already has is replaced.  Every row stays; a text may end up empty.  Null texts stay null and blank lines stay.  See
    :func:`repeated_lines` for which lines are alike.
    """
    docs = docs.drop("n_removed")
    gone = written(repeated_lines(docs, similarity).groupBy("doc_id", "version").agg(F.collect_list("line_no").alias("_gone")), "repeated-lines")
    touched = F.coalesce(_key_filter(gone, "doc_id"), F.lit(False))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    gone = gone.toDF("_id", "_version", "_gone")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version"))  # rows without an id count too
    found = docs.where(touched).join(gone, same, "left")
    kept = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    changed = found.select(*(kept.alias(c) if c == "text" else F.col(c) for c in docs.columns), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))
    return docs.where(~touched).withColumn("n_removed", F.lit(0)).unionByName(changed)
