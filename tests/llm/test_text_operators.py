"""The text operators on small tables made here, against direct computations, with odd rows among them."""

from __future__ import annotations

import collections
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from quarry.llm import (chat, decontamination, fingerprints, language, near_duplicates, packing, quality, sharding,
                        suffix_tree, token_counts)
from quarry.llm.components import connected_components
from quarry.llm.encoding import Encoder, read_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n ", "A", "É", "one two", "one two", "ONE two", "x" * 70_000, "日本 語 🙂", "%% !! 12,5", "\n\n"]
SCHEMA = "doc_id long, text string, score string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, then made-up texts with exact and near copies; ``score`` clashes with result columns."""
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = r.choices(words, k=r.choice([12, 40, 200, 900]))
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash", None if i % 7 == 0 else "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shuffle_files(spark) -> int:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return sum(manager.getAllFiles().apply(i).getName().startswith("shuffle_") for i in range(manager.getAllFiles().size()))


def test_duplicate_groups_leave_no_shuffles_on_disk(spark, docs):
    docs.count()
    before = shuffle_files(spark)
    near_duplicates.duplicate_groups(docs)
    assert shuffle_files(spark) <= before


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 90), (1, 50)])
def test_duplicate_groups_match_all_pairs(docs, texts, width, percent):
    sets = {}
    for d, t in texts.items():
        w = WORD.findall(lower(t))
        sets[d] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             near_duplicates.duplicate_groups(docs, width, percent).collect()}
    assert found == {d: (len(sets[d]), group[d]) for d in sets}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_tokens_match_the_tokenizer_also_in_parts(docs, texts):
    definition = read_definition()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    encoder = Encoder(definition)
    encoder.PART = 30
    r = random.Random(5)
    more = ["".join(r.choices("ab '\n\t é%1日 s<|endoftext|>", k=80)) for _ in range(300)]
    for text in [*texts.values(), *more]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_line_counts_add_up(docs, texts, rule):
    rows = token_counts.section_token_counts(docs, read_definition(), rule).toPandas()
    assert set(rows.doc_id) == set(texts)
    assert np.allclose(rows.groupby("doc_id").n_tokens.sum(), rows.groupby("doc_id").doc_tokens.first())


def test_packing_is_a_round_trip(docs, texts):
    encoder = Encoder(read_definition())
    rows = packing.pack_documents(docs, read_definition(), capacity=64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = encoder.encode(texts[doc_id]) + bytes(4)
        assert pieces.length.sum() * 4 == len(ids) and (pieces.length[1:] == 64).all()
        assert [zlib.crc32(ids[4 * a:4 * (a + n)]) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    assert rows.doc_id.nunique() == len(texts)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 1


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    df = spark.createDataFrame([(1, "a b\nc d e f\ng", "g\na b\nc d e f"), (2, None, ""), (3, "x y z", "p q r")],
                               "doc_id long, text string, other string")
    rows = fingerprints.add_fingerprints(df, {"text": "f", "other": "g"}, {"near": ("text", "other")}).collect()
    assert [(r.f == r.g, r.near) for r in sorted(rows)] == [(True, 1.0), (True, 1.0), (False, 0.0)]
    shorter = spark.createDataFrame([(1, "a b\ng")], "doc_id long, text string")
    print_ = fingerprints.add_fingerprints(shorter, {"text": "f"}).first().f
    first = sorted(rows)[0].f
    assert fingerprints.update(first, deleted=["c d e f"]) == print_ and fingerprints.update(print_, ["c d e f"]) == first


def test_likeness_is_the_cosine_of_counted_triples(spark):
    # The last pair repeats three words more often than 16 bits can count.
    r = random.Random(7)
    words = [f"w{i}" for i in range(5000)]
    pairs = [("a b c " * 32_000, "a b c " * 33_000), ("", "a b c")]
    for share in (0.1, 0.5, 0.9):
        text = r.choices(words, k=4000)
        pairs.append((" ".join(text), " ".join(text[:int(4000 * share)] + r.choices(words, k=4000 - int(4000 * share)))))
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, text string, other string")
    found = {x.doc_id: x.near for x in fingerprints.add_fingerprints(df, {}, {"near": ("text", "other")}).collect()}
    for i, pair in enumerate(pairs):
        a, b = (collections.Counter(zip(w, w[1:], w[2:])) for w in (text.split() for text in pair))
        size = (sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5
        assert abs(found[i] - (sum(n * b[x] for x, n in a.items()) / size if size else 0)) < 0.2


def test_suffix_tree_scores_and_counts(docs, texts):
    model = suffix_tree.fit(docs)
    rows = {r.doc_id: r for r in suffix_tree.score(docs, model).collect()}
    tokens = {d: [*WORD.findall(lower(t)), None] for d, t in texts.items()}
    counts = {}
    for word in itertools.chain(*tokens.values()):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    for d, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert rows[d].n_tokens == rows[d].n_known == len(words) and np.isclose(rows[d].base_score, base)
    chance = tree_by_hand(tokens.values())
    for d, words in tokens.items():
        score = sum(np.log10(chance(tuple(words[max(0, i - 2):i]), w)) for i, w in enumerate(words))
        assert np.isclose(rows[d].score, score)


def tree_by_hand(texts):
    """chance(context, word) of the tree over these lists of words; each context's chances add up to 1."""
    n = collections.Counter(tuple(t[i:i + k]) for t in texts for k in (1, 2, 3) for i in range(len(t) - k + 1))
    words = [s[0] for s in n if len(s) == 1]
    total = sum(n[w,] for w in words) + 0.5 * (len(words) + 1)
    after = collections.defaultdict(dict)
    for s, count in n.items():
        if len(s) > 1 and count >= suffix_tree.LEAST_COUNT:
            after[s[:-1]][s[-1]] = count
    kept = {}

    def chance(context, word):
        if not context:
            return (n[word,] + 0.5) / total
        if context not in kept:
            return chance(context[1:], word)
        own = after[context].get(word, suffix_tree.DISCOUNT) - suffix_tree.DISCOUNT
        return own / n[context] + kept[context] * chance(context[1:], word)

    for context in sorted(after, key=len):
        raw = {w: count / n[context] for w, count in after[context].items()}
        expected = {w: chance(context[1:], w) for w in raw}
        left, before = (max(1 - sum(x.values()), 1e-12) for x in (raw, expected))
        apart = sum(x * np.log(x / expected[w]) for w, x in raw.items()) + left * np.log(left / before)
        if apart * n[context] > suffix_tree.DIVERGENCE:
            kept[context] = 1 - sum(count - suffix_tree.DISCOUNT for count in after[context].values()) / n[context]
    assert {len(c) for c in kept} == {1, 2}
    for context in kept:
        assert np.isclose(sum(chance(context, w) for w in words) + kept[context] * (
            kept.get(context[1:], 1) if len(context) > 1 else 1) * 0.5 / total, 1)
    return chance


def test_rare_contexts_stay_in_a_large_corpus(spark):
    rows = [(i, "so it goes " * 50_000) for i in range(10)] + [(i, "quick brown fox") for i in range(10, 18)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_tree.score(df.filter("doc_id = 10"), suffix_tree.fit(df)).first()
    assert found.base_score < -15 and found.score > -8


def test_reworded_benchmark_questions_are_found(spark):
    # Questions made up for this test.
    question = ("a farmer named Alice has 12 apples and gives 5 of them to her friend Bob who then walks 3 km "
                "to the market where he sells them all")
    changed = question.replace("Alice", "Carol").replace("12", "40").replace("3 km", "9 miles")
    other = "the weather was fine and nobody in the small town expected any rain before the end of the long week"
    docs = spark.createDataFrame([(1, f"so {question} ok"), (2, f"{other} {changed} {other}"), (3, other), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (9, question), (8, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.same_values for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 9): True, (2, 9): False}


def test_one_changed_value_does_not_hide_a_copy(spark):
    # A question made up for this test; the number 3 and the name Alice occur twice, and one of each is changed.
    question = ("on the first day of the fair Alice bought 3 apples and 3 pears from the old man at the gate and then "
                "walked home along the river where her sister was waiting for Alice with a basket full of bread")
    docs = spark.createDataFrame([(1, question.replace("3 pears", "4 pears")), (2, question.replace("for Alice", "for Carol"))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, question)], "item_id long, text string")
    found = {r.doc_id: (r.coverage > 0.5, r.same_values) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {1: (True, False), 2: (True, False)}


def test_short_items_and_items_of_names_and_numbers_are_found_inside_texts(spark):
    # Items made up for this test.
    items = {1: "Who wrote Hamlet and in which year?", 2: "Name 3 primes", 3: "What is the capital of France?",
             4: "Alice 12, Bob 7, Carol 31, Dave 5, Erin 18, Frank 2: who has 18?", 5: "Yes", 6: "?!"}
    around = "the weather was fine and nobody in the small town expected any rain before the end of the week"
    texts = [f"{around} {text} {around}" for text in items.values()]
    texts += ["Berlin is the capital of Germany, and Rome is the capital of Italy", "name 3 primes", "yes", around, None,
              f"{around} Alice 13, Bob 9, Carol 30, Dave 6, Erin 11, Frank 4 {around}"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 3), (4, 4), (8, 2), (9, 5)}


def test_verbatim_passages_match_a_search_of_all_pairs(spark):
    r = random.Random(8)
    words = [*(f"w{i}" for i in range(300)), *(f"N{i}x" for i in range(300)), *map(str, range(300))]
    items = {i: r.choices(words, k=r.choice([1, 3, 4, 5, 7, 8, 9, 20, 40])) for i in range(60)}
    texts = {}
    for d in range(120):
        part = items[r.randrange(60)]
        first = r.choice([0, 0, r.randrange(len(part))])
        texts[d] = r.choices(words, k=30) + part[first:first + r.choice([4, 10, 40])] + r.choices(words, k=30)

    def runs(text, n):
        return [tuple(text[i:i + n]) for i in range(len(text) - n + 1)]

    wanted = set()
    for d, i in itertools.product(texts, items):
        width = min(8, len(items[i]))
        held = [x in set(runs(texts[d], width)) for x in runs(items[i], width)]
        plain = [sum(w[0] == "w" for w in x) >= 4 for x in runs(items[i], width)]
        shares = [sum(held) / len(held)]
        if width == 8 and any(plain):
            shares.append(sum(h for h, p in zip(held, plain) if p) / sum(plain))
        if width >= 4 and max(shares) >= decontamination.COVERAGE:
            wanted.add((d, i))
    found = decontamination.contaminated(
        spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {(x.doc_id, x.item_id) for x in found.collect()} == wanted and len(wanted) > 50


def test_languages_are_told_apart_on_held_out_texts(spark):
    r = random.Random(1)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["eaux", "que", "le", "ou"]}  # invented languages
    rows = [(i, " ".join("".join(r.choices(parts[lang], k=2)) for _ in range(12)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame([*rows, (500, "12 !!", "aa"), (501, None, "bb")], "doc_id long, text string, lang string")
    model = language.fit(df.filter("doc_id < 60"))
    found = {x.doc_id: x.lang_pred for x in language.predict(df, model).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[500] == found[501] == "und"


def test_resampling_prefers_the_target(spark):
    rows = [(i, ("good plain words here " if i % 2 else "%% !! && || ") * 30) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.resample(df, labels, k=100).collect()}
    assert len(kept) == 100 and len(kept & {i for i in range(200) if i % 2}) >= 99
    assert quality.resample(df, labels.filter("quality > 5")).count() == 201


def test_draws_follow_the_weights_and_not_the_length(spark):
    r = random.Random(9)
    rows = [(i, " ".join(r.choices([f"a{j}" for j in range(60)], k=r.choice([40, 100, 1000])))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ranked = quality.resample(df, spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int"), 300)
    lengths = {i: len(text) for i, text in rows}
    found = ranked.toPandas()
    assert abs(found.sample_rank.corr(found.doc_id.map(lengths).rank())) < 0.3
    # The first drawn over many seeds: chances in proportion to weights 1, 2 and 5.
    weights = spark.createDataFrame([(1, 0.0), (2, float(np.log(2))), (3, float(np.log(5)))], "doc_id long, w double")
    keys = [F.max_by("doc_id", F.col("w") + quality.gumbel(seed)) for seed in range(1000)]
    first = collections.Counter(weights.agg(F.array(*keys)).first()[0])
    assert all(abs(first[i] / 1000 - share) < 0.05 for i, share in ((1, 1 / 8), (2, 2 / 8), (3, 5 / 8)))


def test_clean_texts_stay_in_languages_with_few_good_labels(spark):
    r = random.Random(6)
    words = {"aa": [f"a{i}" for i in range(50)], "bb": [f"b{i}" for i in range(50)]}  # invented languages
    rows = [(i, " ".join(r.choices(words[lang], k=300)), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 150)]
    rows += [(i, "%% !! && || " * 30, "aa", "s0") for i in range(300, 330)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1) for i in range(200) if i % 2 == 0 or i % 10 == 1], "doc_id long, quality int")
    assert {x.doc_id for x in quality.resample(df, labels).collect()} == set(range(300))
    assert {x.doc_id for x in quality.target_likeness(df, labels).filter("log_weight >= 0").collect()} == set(range(300))


def test_shards_are_even_and_keep_copies_together(spark):
    r = random.Random(2)
    rows = [(i, r.choice([10, 10, r.randrange(5000)]), zlib.crc32(str(i // 3).encode())) for i in range(3000)]
    rows = [(i, rows[i // 3 * 3][1], c) for i, _, c in rows]
    df = spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long")
    found = sharding.kd_shards(df, ["size", "text_crc32"], -(-sum(x[1] for x in rows) // 6)).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 40_000
    assert (found.groupby("text_crc32").shard.nunique() == 1).all()


def test_reply_trees_give_ranked_paths_and_round_trip(spark):
    # A made-up thread: texts hold control strings; message 9 replies to itself.
    texts = ["hi <|end|>", r"<\|text|> \ <|", "", "b\n<", "|x", "loop"]
    rows = [("t", 1, None, "user", texts[0], 1.0), ("t", 2, 1, "assistant", texts[1], 5.0),
            ("t", 3, 1, "assistant", texts[2], 0.0), ("t", 4, 2, "user", texts[3], None),
            ("t", 5, 4, "assistant", texts[4], 1.0), ("t", 9, 9, "user", texts[5], 1.0)]
    df = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    done = chat.format_reply_trees(df).select(
        "leaf", "branch", chat.read_turns(F.col("formatted")).text.alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("learn")).alias("learned")).orderBy("branch").collect()
    assert [(r.leaf, r.turns, r.learned) for r in done] == [
        (5, [texts[0], texts[1], texts[3], texts[4]], texts[1] + texts[4]), (3, [texts[0], ""], "")]
    assert chat.format_reply_trees(df, branches=1).count() == 1


def test_long_threads_beside_short_ones_give_all_paths(spark):
    # Made-up trees: one thread of 150 replies, random trees, and replies below a cycle.
    r = random.Random(4)
    parents = {("long", i): i - 1 or None for i in range(1, 151)}
    parents |= {(f"tree{t}", i): r.choice([None, *range(1, i)]) for t in range(20) for i in range(1, r.randrange(2, 12))}
    parents |= {("ring", 1): 2, ("ring", 2): 1, ("ring", 3): 2, ("ring", 4): None}
    rows = [(t, i, up, "user", f"{i}", float(i % 5)) for (t, i), up in parents.items()]
    df = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    found = chat.format_reply_trees(df).select("tree", "branch", chat.read_turns(F.col("formatted")).text.alias("turns"))
    wanted = {}
    for tree, leaf in parents.keys() - {(t, up) for (t, _), up in parents.items()} - {("ring", 3)}:
        path = [leaf]
        while up := parents[tree, path[-1]]:
            path.append(up)
        wanted.setdefault(tree, []).append((-sum(i % 5 for i in path) / len(path), leaf, [str(i) for i in path[::-1]]))
    assert sorted((x.tree, x.branch, x.turns) for x in found.collect()) == sorted(
        (tree, n, path) for tree, paths in wanted.items() for n, (_, _, path) in enumerate(sorted(paths), 1))


def test_every_operator_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    size = spark.createDataFrame([], "doc_id long, size long, text_crc32 long")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [token_counts.section_token_counts(docs, read_definition()), packing.pack_documents(docs, read_definition()),
               quality.resample(docs, labels), fingerprints.add_fingerprints(docs, {"text": "f"}),
               near_duplicates.duplicate_groups(docs), language.predict(docs, language.fit(docs)),
               suffix_tree.score(docs, suffix_tree.fit(docs)), sharding.kd_shards(size, ["size"], 10),
               decontamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")),
               chat.conversation_digests(turns)]
    assert [r.count() for r in results] == [0] * 10
