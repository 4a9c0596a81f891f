"""Near-duplicate lines removed by an exact set-similarity join, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

BUCKETS = 1 << 16
#: Lines of more words than this are told apart by 128 parities, others by 64.
LONG = 80
#: A text is known by its id and hash, as different texts may share an id.
TEXT = ["doc_id", "version"]
PLACE = [*TEXT, "line_no"]


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def _plain(text: Column) -> Column:
    """Lower-cased, with each white space but line breaks as a space."""
    plain = F.lower(text)
    for space in "\t\x0B\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return plain


def _words(plain: Column) -> Column:
    """Splitting at one plain character is much faster than at a pattern."""
    return F.array_remove(F.split(plain, " "), "")


def _marks(line: Column) -> Column:
    """A plain line's distinct words as hashes; the empty word is no word."""
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _rarity(texts: DataFrame) -> Column:
    """For each bucket of word hashes, the bits that turn the bucket in a hash into its rank, as one array.

    Buckets rank by their number of words, rarest first. The array's size is
    ``BUCKETS`` whatever the corpus holds. Words of a bucket share a rank,
    which costs some speed and no result.
    """
    words = texts.select(F.explode(_words(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")))).alias("word"))
    counts = words.groupBy(F.shiftrightunsigned(F.xxhash64("word"), 48).alias("bucket")).count()
    every = texts.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select("bucket", F.coalesce("count", F.lit(0)).alias("count"))
    by_count = filled.agg(F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("order"))
    ranked = by_count.select(F.posexplode("order").alias("rank", "entry")).select("rank", "entry.bucket")
    turn = F.shiftleft((F.col("rank") - BUCKETS // 2).cast("long").bitwiseXOR(F.col("bucket")), 48).alias("turn")
    ranks = ranked.select("bucket", turn).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("bucket", "turn"))), lambda e: e["turn"]).alias("ranks"))
    return staged(ranks, "word-ranks").scalar()


def _with_tokens(lines: DataFrame, ranks: Column) -> DataFrame:
    """Adds ``size`` and ``tokens``: a plain line's distinct words as numbers, rarest first: the bucket's rank, then the hash."""
    def number(mark: Column) -> Column:
        turned = mark.bitwiseXOR(F.col("ranks")[F.shiftrightunsigned(mark, 48)])
        return F.coalesce(turned, F.lit(0).cast("long"))  # never null, which makes sorting faster

    # The marks are a step of their own, and used twice, so that Spark works them out in compiled code.
    # The ranks come after it: Spark then reads them in place and copies them into no row.
    marked = lines.withColumn("marks", _marks(F.col("line"))).drop("line")
    sized = marked.withColumns({"size": F.size("marks"), "ranks": ranks})
    return sized.withColumn("tokens", F.sort_array(F.transform("marks", number))).drop("marks", "ranks")


def _parity(step: str) -> Column:
    """Whether each of 64 buckets of tokens holds an odd number of those whose ``step`` is 1, as bits.

    Two sets' parities differ in no more bits than the sets do in tokens.
    """
    return F.expr(f"aggregate(tokens, 0L, (bits, t) -> bits ^ shiftleft({step}, cast(t & 63 as int)))")


def _possible_lines(first: DataFrame, threshold: float) -> DataFrame:
    """Per document: its lines that may have a partner, each with the rare words it may share with one."""
    index = first.select("line", "size", "all", "high", F.posexplode("rare").alias("at", "token"))
    a, b = index.alias("a"), index.alias("b")
    need = F.expr("a.size + b.size") * (threshold / (1 + threshold)) - 1e-9
    most = F.expr("least(a.size - a.at, b.size - b.at)")
    finer = "bit_count(a.all ^ a.high ^ b.all ^ b.high) + bit_count(a.high ^ b.high)"
    apart = F.expr(f"coalesce({finer}, bit_count(a.all ^ b.all))")
    other = F.expr("a.token = b.token and a.line <> b.line")
    found = a.join(b, other & (most >= need) & (F.expr("a.size + b.size") - apart >= 2 * need), "left_semi")
    shared = staged(found.groupBy("line").agg(F.collect_list("token").alias("shared")), "shared-words")
    lines = first.select("line", *PLACE).join(shared, "line")
    return staged(lines.groupBy(*TEXT).agg(F.collect_list(F.struct("line_no", "shared")).alias("wanted")), "possible-lines")


def near_duplicate_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """``doc_id, version, line_no`` of lines like an earlier one; ``version`` is a hash of the text.

    Earlier means in a document with a smaller id, or further up in the same
    one. Lines are alike when the Jaccard similarity of their sets of words,
    lower-cased, is at least ``threshold``. Lines with equal sets are joined as
    one. Two alike lines share one of their rarest words, so only these are
    joined; length, position and parity filters leave the words under which a
    line may have a partner, and only there the sets themselves are compared.
    Both joins ask whether a partner exists and never list pairs.
    """
    texts = _texts(documents, id_column, text_column).where("doc_id is not null")
    lines = texts.select(*TEXT, F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("line_no", "line"))
    ranks = _rarity(texts)
    size = F.col("size")
    prefix = (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")
    # Half of a hash is enough to look for partners: the sets compared later are whole.
    rare = F.transform(F.slice("tokens", F.lit(1), prefix), lambda t: t.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    sets = staged(_with_tokens(lines.where(F.trim("line") != ""), ranks).select(
        *PLACE, F.xxhash64("tokens").alias("set"), "size", _parity("1L").alias("all"),
        F.when(size > LONG, _parity("shiftright(t, 6) & 1L")).alias("high"), rare.alias("rare")), "line-sets")
    # Equal sets agree in all but their places, so the smallest of these rows is the first line.
    earliest = sets.groupBy("set").agg(F.min(F.struct(*PLACE, "size", "all", "high", "rare")).alias("first")).select("first.*")
    first = staged(earliest.select(F.monotonically_increasing_id().alias("line"), *PLACE, "size", "all", "high", "rare"), "first-lines")

    wanted = _possible_lines(first, threshold)

    picked = (texts.join(wanted, TEXT).select(*TEXT, F.split("text", "\n").alias("lines"), "wanted")
              .select(*TEXT, "lines", F.inline("wanted")).select(*PLACE, "shared", _plain(F.get("lines", "line_no")).alias("line")))
    full = picked.select(*PLACE, _marks(F.col("line")).alias("marks"), "shared").select(*PLACE, "marks", F.explode("shared").alias("token"))
    a, b = full.alias("a"), full.alias("b")
    need = F.expr("size(a.marks) + size(b.marks)") * (threshold / (1 + threshold)) - 1e-9
    earlier = F.expr("a.token = b.token and struct(b.doc_id, b.version, b.line_no) < struct(a.doc_id, a.version, a.line_no)")
    alike = (F.expr("least(size(a.marks), size(b.marks))") >= need) & (F.expr("size(array_intersect(a.marks, b.marks))") >= need)
    near = staged(a.join(b, earlier & alike, "left_semi").select(*PLACE).distinct(), "similar-lines")
    kept = first.select(*PLACE).join(near, PLACE, "left_anti")
    return staged(sets.select(*PLACE).distinct().join(kept, PLACE, "left_anti"), "repeated-lines")


def remove_similar_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_lines, n_removed, text`` with near-duplicate lines taken out.

    The first of each kind of line stays, and so do lines without words. Null
    texts count as empty. Documents without an id stay as they are and remove
    nothing elsewhere. Different texts under one id are different documents, in
    the order of a hash; rows that repeat id and text are taken for one. Other
    columns are not read.
    """
    gone = near_duplicate_lines(documents, id_column, text_column, threshold)
    listed = gone.groupBy(*TEXT).agg(F.collect_list("line_no").alias("gone"))
    texts = _texts(documents, id_column, text_column)
    marked = texts.where("doc_id is not null").join(listed, TEXT, "left")
    unnamed = texts.where("doc_id is null").withColumn("gone", F.lit(None).cast("array<int>"))
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    return marked.union(unnamed).withColumn("lines", F.split("text", "\n")).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), F.array_join(kept, "\n").alias("text"))
