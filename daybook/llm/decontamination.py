"""Benchmark passages in documents, also with other numbers, names or units, found through word templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from daybook.llm.corpus import broadcast_if_small, read_table

WINDOW = 5
#: Units of measure and money that belong to the number before them.
UNITS = ("mm cm dm m km inch inches ft feet foot yard yards mile miles mg g kg t lb lbs oz ounce ounces ml cl l liter "
         "liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents pound pounds percent").split()
#: White space other than a single blank.
WIDE_SPACE = r"[\s\p{Z}&&[^ ]][\s\p{Z}]*+| [\s\p{Z}]++"
#: One to four capitalised words after a lower-case word or a number.
NAMES = r"\p{Lu}(?<=[\p{Ll}0-9],? \p{Lu})\p{Ll}++(?: \p{Lu}\p{Ll}++){0,3}(?![\p{L}\p{N}])"
#: A marked name, a number with its unit if it has one, or a word, all in lower case.
TOKENS = (r"\x01[^\x02]*+\x02|[0-9]++(?:[.,][0-9]++){0,4}(?: ?(?:" + "|".join(sorted(UNITS, key=len, reverse=True))
          + r")(?![\p{L}\p{N}]))?|[\p{L}\p{M}]++")
#: Most distinct windows of a benchmark for which documents are searched with a bit table.
TABLE_WINDOWS = 200_000
BROADCAST_ROWS = 1_000_000


def bit_table(hashes: list[int]) -> tuple[str, int]:
    """SQL for an array of 64-bit numbers in which the bit of each hash is set, and the array's length.

    About one in sixteen bits is set at most, so most other hashes find a 0.
    """
    size = 1 << max(0, len(hashes) * 16 - 1).bit_length() >> 6 or 1
    table = [0] * size
    for h in hashes:
        table[h % size] |= 1 << (h >> 32) % 64
    signed = (x - (1 << 64) if x >> 63 else x for x in table)
    return f"cast(split('{' '.join(map(str, signed))}', ' ') AS array<bigint>)", size


def template_windows(texts: DataFrame, key: str, wanted: list[int] | None = None) -> DataFrame:
    """Windows of ``WINDOW`` words of the canonical template of each text: key, plain, at, first, hash, slots.

    Names, numbers and numbers with a unit become typed placeholders, other words lower
    case. Names show by their capitals only, so a text with names also has ``plain``
    windows, in which they are words like others. ``at`` counts the words of the window's
    own form, ``first`` those of the template; it is null where a plain window starts
    within a name. ``slots`` has a hash of the original of each placeholder and 0 for plain words.
    A text with fewer words has one window with all of them, so it only meets a text that
    is equal to it as a whole. A window without any plain word only meets its own originals:
    otherwise every list of numbers would meet every other one, at each place. Null and empty texts have no window. With ``wanted``, most
    windows with other hashes are left out before they become rows.
    """
    spaced = f"regexp_replace(translate(coalesce(text, ''), '\\u0001\\u0002', '  '), r'{WIDE_SPACE}', ' ')"
    marked = f"lower(regexp_replace({spaced}, r'{NAMES}', '\\u0001$0\\u0002'))"
    template = texts.select(F.col(key).alias("key"), F.expr(f"regexp_extract_all({marked}, r'{TOKENS}', 0)").alias("template"))
    split = template.withColumn("split", F.expr(
        f"IF(size(template) >= {WINDOW} AND exists(template, t -> t < ' '), flatten(transform(template, (t, i) -> IF(t < ' ',"
        " transform(split(substring(t, 2, length(t) - 2), ' '), (w, k) -> struct(w AS word, IF(k = 0, i, NULL) AS first)),"
        " array(struct(t AS word, i AS first))))), NULL)"))
    tokens = split.select("key", F.expr(
        "inline(filter(array(struct(false AS plain, template AS tokens, CAST(NULL AS array<int>) AS firsts),"
        " struct(true AS plain, split.word AS tokens, split.first AS firsts)), f -> f.tokens IS NOT NULL))"))
    typed = tokens.select("key", "plain", "firsts", "tokens", F.size("tokens").alias("n"), F.expr(
        "transform(tokens, t -> CASE WHEN t >= 'a' THEN xxhash64(t) WHEN t < '0' THEN 1L"
        " WHEN t RLIKE '[a-z]$' THEN 2L ELSE 3L END)").alias("words"))
    taken, originals = (", ".join(f"{of}[i + {k}]" for k in range(WINDOW)) for of in ("words", "tokens"))
    only_slots = " AND ".join(f"words[i + {k}] BETWEEN 1 AND 3" for k in range(WINDOW))
    hashed = typed.select("key", "plain", "firsts", "tokens", F.expr(
        f"CASE WHEN n = 0 THEN array() WHEN n < {WINDOW} THEN array(xxhash64(words, n))"
        f" ELSE transform(sequence(0, greatest(n - {WINDOW}, 0)), i -> IF({only_slots}, xxhash64({originals}), xxhash64({taken}))) END").alias("hashes"))
    places = "transform(hashes, (h, i) -> struct(i AS at, h AS hash))"
    if wanted is not None:
        table, size = bit_table(wanted)
        hashed = hashed.withColumn("_table", F.expr(table))
        places = f"filter({places}, p -> getbit(_table[int(pmod(p.hash, {size}L))], int(pmod(shiftright(p.hash, 32), 64L))) = 1)"
    slots = f"transform(slice(tokens, p.at + 1, {WINDOW}), t -> IF(t >= 'a', 0L, xxhash64(t)))"
    return hashed.select("key", "plain", F.expr(
        f"inline(transform({places}, p -> struct(p.at AS at, IF(plain, firsts[p.at], p.at) AS first, p.hash AS hash, {slots} AS slots)))"))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, item_id, share and reworded for each benchmark item that a document contains.

    ``share`` is the part of the item's template windows found in the document, at
    least ``similarity``. A window is found in either form, as a template or with its names
    as plain words. In one occurrence of the item, equal originals should stand for equal
    ones: a window counts if each of its originals is that of the item or the most frequent
    one in its role. ``reworded`` says that some original differs. Documents (doc_id, text)
    with the same doc_id count as one, as do items; null ids are an id of their own.
    Documents without a hit have no row.
    """
    # In a document an item's first word may follow another one, and then count as a name.
    within = benchmark.withColumn("text", F.concat(F.lit("a "), "text"))
    windows = template_windows(benchmark, "item_id").unionByName(
        template_windows(within, "item_id").where("at > 0").withColumns(
            {"at": F.col("at") - 1, "first": F.col("first") - 1}))
    items = windows.where("first IS NOT NULL").select(
        F.col("key").alias("item_id"), F.col("plain").alias("item_plain"), F.col("at").alias("item_at"),
        F.col("first").alias("window"), "hash", F.col("slots").alias("item_slots")).distinct()
    sizes = items.where("NOT item_plain").groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"))
    hashes = [r["hash"] for r in items.select("hash").distinct().limit(TABLE_WINDOWS + 1).collect()]
    wanted = hashes if len(hashes) <= TABLE_WINDOWS else None
    met = template_windows(docs, "doc_id", wanted).join(broadcast_if_small(items, BROADCAST_ROWS), "hash")
    # Windows of one occurrence have the same offset between document and item, counted in the same forms.
    occurrences = met.groupBy(F.col("key").alias("doc_id"), "item_id", "plain", "item_plain",
                              (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set(F.struct("window", F.expr(
            "filter(transform(arrays_zip(item_slots, slots), (s, k) -> struct(item_at + k AS at, s.item_slots AS original,"
            " s.slots AS filling)), s -> s.original != 0)").alias("filled"))).alias("windows"))
    usual = occurrences.withColumn("all", F.expr("array_distinct(flatten(windows.filled))")).withColumn("usual", F.expr(
        "map_from_entries(transform(array_distinct(all.original), o -> struct(o, array_max(transform("
        "array_distinct(filter(all, s -> s.original = o).filling), f ->"
        " struct(size(filter(all, s -> s.original = o AND s.filling = f)) AS times, f AS filling))).filling)))"))
    consistent = usual.select("doc_id", "item_id", F.explode(F.expr(
        "filter(windows, w -> forall(w.filled, s -> s.filling = s.original OR s.filling = usual[s.original]))")).alias("met")).select(
        "doc_id", "item_id", "met.window", F.exists("met.filled", lambda s: s["original"] != s["filling"]).alias("reworded"))
    found = consistent.groupBy("doc_id", "item_id").agg(
        F.countDistinct("window").alias("n_found"), F.max("reworded").alias("reworded"))
    return (found.join(broadcast_if_small(sizes, BROADCAST_ROWS).withColumnRenamed("item_id", "id"), F.expr("item_id <=> id"))
            .where(f"n_found >= {similarity} * n_windows")
            .select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"), "reworded"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with 80 % of their five-word templates."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
