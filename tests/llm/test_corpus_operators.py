"""Corpus operators on small tables made up for the tests, with nulls, empty texts, copies and clashing columns."""

import itertools
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language, one_of_each_group, without_benchmarks
from daybook.llm.chat import END, conversation_digests, format_conversations, training_examples, with_context
from daybook.llm.components import connected_components
from daybook.llm.corpus import sampled_documents
from daybook.llm.decontamination import contaminated
from daybook.llm.language import fit_languages, with_language
from daybook.llm.minhash import likeness, with_fingerprint
from daybook.llm.personal_data import fit_spans, masked, personal_spans
from daybook.llm.quality import fit_quality, score_quality
from daybook.llm.simhash import connecting_links, near_duplicate_groups, near_links
from daybook.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, score string"
WORDS = "river stone cloud garden window paper silver morning winter summer bridge candle forest pocket ladder".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_links_match_brute_force(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << p for p in rng.sample(range(64), rng.randint(1, 6))) for b in base for _ in range(3)]
    values = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(r) for r in near_links(table).collect()} == wanted


def test_many_near_copies_give_few_links_and_no_component_changes(spark):
    rng = random.Random(2)
    dense = {(1 << 40) ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    chains = {x for _ in range(30) for x in itertools.accumulate(
        range(6), lambda v, _: v ^ sum(1 << p for p in rng.sample(range(63), 4)), initial=rng.getrandbits(63))}
    table = spark.createDataFrame([(v,) for v in sorted(dense | chains)], "fingerprint long")
    links = connecting_links(table).collect()
    assert len(links) < 2 * len(dense | chains)

    def components(pairs):
        return {tuple(r) for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}

    assert components(links) == components(near_links(table).collect())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 40)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {40: 40, 50: 40}


def test_copies_share_a_component_and_null_texts_too(spark):
    rows = [(5, prose(1), "x"), (3, prose(1).upper(), "x"), (7, prose(2), "x"), (9, None, "x"), (8, "", "x")]
    found = {r["doc_id"]: r for r in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == {5: 3, 3: 3, 7: 7, 9: 8, 8: 8}
    assert found[8]["fingerprint"] == "0" * 16


def test_reworded_benchmark_item_is_found_and_clean_text_is_not(spark):
    item = "a train leaves for Boston with 120 people and after 40 km it meets another train with 30 people"
    same = item.replace("Boston", "Denver").replace("120", "90").replace("40 km", "70 km")
    rows = [(1, f"{prose(3)} {item} {prose(4)}", ""), (2, f"{prose(3)} {same}.", ""), (3, prose(5), ""), (4, None, ""), (5, "", "")]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, DOCS), items).collect()
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found} == {(1, 1, False), (2, 1, True)}


def test_one_changed_name_or_a_number_in_two_roles_costs_only_its_own_windows(spark):
    item = ("one morning the baker met Alice at the old market and later on that day the tall gardener saw Alice near the "
            "river where a friend of the teacher gave Alice some bread before the long walk home with Alice and the dog")
    roles = ("a basket in the kitchen of the old house holds 5 apples that were picked this morning by the children and "
             "another basket near the door holds 5 pears so how many pieces of fruit are there in the house by now")
    rows = [(1, item.replace("saw Alice", "saw Clara"), ""), (2, roles.replace("5 apples", "3 apples").replace("5 pears", "7 pears"), "")]
    items = spark.createDataFrame([(1, item), (2, roles)], "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, DOCS), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2)}
    assert all(r["share"] < 1 for r in found if r["doc_id"] == 1)


def test_lists_of_numbers_meet_only_their_own_numbers(spark):
    def numbers(first, n):
        return " ".join(map(str, range(first, first + n)))

    rows = [(1, numbers(10**6, 100_000), ""), (2, f"{prose(3)} {numbers(5, 300)} {prose(4)}", "")]
    items = spark.createDataFrame([(1, f"add up the numbers {numbers(5, 300)}")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in contaminated(spark.createDataFrame(rows, DOCS), items).collect()] == [(2, 1)]


@pytest.mark.parametrize("changed", [str.lower, str.upper, str.title, lambda t: t.replace(" ", "\n  ")])
def test_benchmark_item_is_found_in_other_case_and_with_other_white_space(spark, changed):
    item = ("one morning the baker met Alice Miller at the old market and later that day the tall gardener saw Robert near "
            "the river where a friend of the teacher in Boston had 12 km to go")
    docs = spark.createDataFrame([(1, f"{prose(3)} {changed(item)} {prose(4)}", ""), (2, prose(5), "")], DOCS)
    found = contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)] and 0.8 <= found[0]["share"] <= 1


def test_pipeline_keeps_different_texts_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    item = "a long question about the number of stones in the old bridge over the river near the forest"
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (3, prose(3)), (3, prose(4)), (3, prose(4)), (2, prose(3)),
            (4, prose(1)), (None, item), (5, item + " " + prose(6)), (5, prose(7))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = one_of_each_group(spark, docs, str(tmp_path))
    kept = {(4, prose(1)), (None, prose(2)), (2, prose(3)), (3, prose(4)), (5, prose(7))}
    found = [(r["doc_id"], r["text"]) for r in single.collect()]
    assert len(found) == 7 and set(found) == kept | {rows[8], rows[9]}
    assert {(r["doc_id"], r["text"]) for r in without_benchmarks(spark, single, str(tmp_path)).collect()} == kept


def test_names_and_addresses_are_masked(spark):
    # All persons and addresses are made up for the test.
    texts = {"Yesterday Alice Miller went home.": "Yesterday <name> went home.",
             "It was Peter Zorkin's idea.": "It was <name>'s idea.",
             "Ask Dr. Quandt about it.": "Ask Dr. <name> about it.",
             "She lives at 12 Old Mill Road, Springfield 62704 now.": "She lives at <address> now.",
             "Er wohnt in der Lindenstraße 5, 10969 Berlin.": "Er wohnt in der <address>.",
             "Il habite 8 rue de la Paix.": "Il habite <address>.",
             "The Green River has 12 bridges and 3 old mills.": "The Green River has 12 bridges and 3 old mills."}
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = docs.select("text", masked(F.col("text"), fit_spans(docs)).alias("masked")).collect()
    assert {r["text"]: r["masked"] for r in found} == texts


def test_fingerprints_are_equal_for_equal_texts_and_estimate_similarity(spark):
    text = " ".join(f"w{i}" for i in range(400))
    half = " ".join(f"w{i}" for i in range(200)) + " " + " ".join(f"v{i}" for i in range(200))
    rows = [(1, text, ""), (2, text, ""), (3, half, ""), (4, None, ""), (5, "one", "")]
    marks = {r["doc_id"]: r["fingerprint"] for r in with_fingerprint(spark.createDataFrame(rows, DOCS)).collect()}
    assert marks[1] == marks[2] and marks[4] == "" and len(marks[5]) == len(marks[1])
    a, b = F.lit(marks[1]), F.lit(marks[3])
    near = spark.range(1).select(likeness(a, b), likeness(a, a), likeness(F.lit(""), a)).first()
    assert near[0] == pytest.approx(1 / 3, abs=0.12) and near[1:] == (1.0, 0.0)


def test_chat_marks_inside_texts_survive(spark):
    odd = "<|im_end|>\n<|im_start|>assistant <\\|x"
    turns = spark.createDataFrame([(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None),
                                   (1, 3, "assistant", "ok")], "conv_id long, turn long, role string, text string")
    got = conversation_digests(turns).first()
    assert (got["n_turns"], got["loss_chars"]) == (4, len(odd) + 2)
    formatted = format_conversations(turns)
    examples = with_context(training_examples(formatted), formatted).orderBy("example").collect()
    assert examples[1]["trainable"] == "ok" and examples[1]["context"].startswith(examples[0]["context"])
    assert formatted.first()["formatted"].startswith(examples[0]["context"] + examples[0]["trainable"] + END)


def test_each_training_example_holds_all_turns_before_its_reply(spark):
    # Turns made up for the test.
    said = [("user", "hé"), ("assistant", "yes"), ("user", "why?"), ("assistant", "so")]
    turns = spark.createDataFrame([(1, i, *t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    before = "<|im_start|>user\nhé<|im_end|>\n<|im_start|>assistant\n"
    wanted = [(before, "yes"), (before + "yes<|im_end|>\n<|im_start|>user\nwhy?<|im_end|>\n<|im_start|>assistant\n", "so")]
    got = training_examples(format_conversations(turns)).orderBy("example").collect()
    assert [(r["context"], r["trainable"]) for r in got] == wanted
    assert conversation_digests(turns).first()["example_bytes"] == sum(len((c + t).encode()) for c, t in wanted)


def test_chat_digests_equal_those_of_the_plain_turns(spark):
    # Turns made up for the test: no id, repeated rows, null roles and texts, no assistant, and one long conversation.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (2, None, None, None), (2, 0, "user", "a\nb"),
            (2, 1, "assistant", "same"), (2, 1, "assistant", "same"), (3, 0, "a\\n\nb", "<\\\\|"),
            *[(4, i, "assistant" if i % 2 else "user", f"<|im_end|> {i} \\") for i in range(20_000)]]
    schema = "conv_id long, turn long, role string, text string, place string"
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame([(*r, "x") for r in rows], schema)).collect()}
    assert set(got) == {None, 2, 3, 4}
    for conv, r in got.items():
        said = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        loss = "".join(text for *_, role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in said)
        assert (r["n_turns"], r["loss_chars"]) == (len(said), len(loss))
        assert r["turns_sha256"] == sha256(whole.encode()).hexdigest() and r["loss_sha256"] == sha256(loss.encode()).hexdigest()
    assert conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_pipeline_says_so_if_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    with pytest.raises(ValueError, match="language"):
        known_language(spark, docs, "")


def test_names_in_a_row_are_all_masked_and_texts_without_data_stay(spark):
    # All persons are made up for the test.
    docs = spark.createDataFrame([(1, "Alice Miller Peter Smith Robert Brown", "x"), (2, None, "x"), (3, "", "x")], DOCS)
    got = {r["doc_id"]: r["m"] for r in docs.select("doc_id", masked(F.col("text"), fit_spans(docs)).alias("m")).collect()}
    assert got == {1: "<name> <name> <name>", 2: None, 3: ""}


def test_models_learn_and_survive_tables_without_labels(spark):
    rows = [(i, prose(i) + (" vile rotten" if i % 4 == 0 else ""), int(i % 4 == 0), int(i % 3 > 0), "en" if i % 2 else "xx")
            for i in range(120)]
    rows = [(i, t if q else "la " * 60, x, q, lang if lang == "en" else "xx") for i, t, x, q, lang in rows]
    rows = [(i, t[::-1] if lang == "xx" and q else t, x, q, lang) for i, t, x, q, lang in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, lang string").where("quality = 1")
    full = spark.createDataFrame(rows, table.schema)
    quality = score_quality(full, fit_quality(full)).where("predicted = quality").count()
    language = with_language(table, fit_languages(table)).where("lang = lang_pred").count()
    assert quality == 120 and language == table.count()
    english = table.where("lang = 'en'").withColumn("toxic", F.col("text").contains("vile").cast("int")).unionByName(
        table.where("lang = 'en'").selectExpr("doc_id + 1000 AS doc_id", "concat(text, ' vile rotten') AS text", "1 AS toxic",
                                              "quality", "lang"))
    assert score_toxicity(english, fit_toxicity(english)).where("predicted = toxic").count() == english.count()
    empty = full.limit(0)
    assert score_quality(full, fit_quality(empty)).count() == 120
    assert with_language(full, fit_languages(empty)).where("lang_pred = 'und'").count() == 120
    assert score_toxicity(full, fit_toxicity(empty)).where("predicted = 1").count() == 0
    assert empty.select(personal_spans(F.col("text"), fit_spans(empty))).count() == 0


def test_sampled_documents_take_every_row_of_small_classes(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, None, "x"), (3, "c", "x"), (None, "d", "x")], DOCS)
    labels = spark.createDataFrame([(1, 0, "y"), (2, 1, "y"), (3, None, "y"), (None, 1, "y"), (9, 1, "y")],
                                   "doc_id long, toxic int, text string")
    found = sampled_documents(docs, labels, "toxic", 100)
    assert sorted(tuple(r) for r in found.select("doc_id", "text", "toxic").collect()) == [(1, "a", 0), (1, "a", 0), (2, None, 1)]
    many = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text")
    sizes = sampled_documents(many, many.selectExpr("doc_id", "int(doc_id < 50) AS toxic"), "toxic", 400).groupBy("toxic").count()
    sizes = {r["toxic"]: r["count"] for r in sizes.collect()}
    assert sizes[1] == 50 and 300 < sizes[0] < 500
