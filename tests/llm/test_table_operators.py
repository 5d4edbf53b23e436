"""Operators that join or group rows, against brute force. All texts and vectors are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from shelfscope.llm import near_duplicates as nd
from shelfscope.llm.chat_format import format_chats
from shelfscope.llm.components import connected_components
from shelfscope.llm.sharding import add_shard, assign_shards, deal_slots, load_map, slot_sizes, store_map
from shelfscope.llm.vector_search import top_k


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (7, 200)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    links.remove((5, 5))
    want = components({x for pair in links for x in pair}, links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def brute_force(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").replace("\n", " ").split(" ")
        words = [w.lower() for w in words if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b) and a and b
    links = [(i, j) for i in sets for j in sets if i < j and near(sets[i], sets[j])]
    return {i: (len(sets[i]), c) for i, c in components(sets, links).items()}


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(5)
    sentence = lambda n: [pick.choice("abcdefghijklmnopqrstuvwxyz") + pick.choice("xyz") for _ in range(n)]
    common, texts = sentence(30), []
    for base in [sentence(120), sentence(40), sentence(9)]:
        for _ in range(30):  # more than the leaders of a group, some of them only linked through others
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = "changed" + str(pick.randint(0, 9))
            texts.append(" ".join(copy))
    texts += [" ".join(sentence(25) + common) for _ in range(15)]
    texts += [None, "", " \n ", "one", "ONE", "one two three four", "one two three four", "one two three", " ".join(sentence(9000))]
    rows = list(enumerate(texts, start=10))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, cls string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df).collect()}
    assert got == brute_force(rows)
    assert nd.near_duplicates(df.limit(0)).count() == 0


def test_vector_search_equals_brute_force(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # a large group of copies, so ties at the k-th place
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (1000, [], "x"), (1001, [1.0, None], "x"), (1002, [float("nan")] * 8, "x"), (1100, [0.5, 0.5], "x"), (None, [1.0] * 8, "x")]
    df = spark.createDataFrame([*rows, *odd, rows[100]], "vec_id bigint, embedding array<float>, score string")
    got = top_k(df, F.col("vec_id") % 50 == 0, k=10).collect()
    exact = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    want = set()
    for q in range(0, 600, 50):
        scores = exact @ exact[q]
        others = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:10]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(others, start=1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k(df.limit(0), F.lit(True)).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    turns = lambda conv, *texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t, "x") for i, t in enumerate(texts)]
    rows = [
        *turns(1, "hi"), *turns(2, "hi", "hello"), *turns(3, "hi", "hello", "bye"), *turns(4, "hi", "other"),
        *turns(5, "hi", "hello", "bye"), *turns(6, "hello", "hi"), *turns(7, None), *turns(8, "<|im_end|>"), *turns(8, "<|im_end|>"),
        (None, 0, "user", "lost", "x"),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, chat string")
    got = {r.conv_id: (r.n_turns, r.copies, r.chat) for r in format_chats(df).collect()}
    assert {c: v[:2] for c, v in got.items()} == {3: (3, 2), 4: (2, 1), 6: (2, 1), 7: (1, 1), 8: (1, 1)}
    assert got[4][2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert got[8][2] == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert format_chats(df.limit(0)).count() == 0


def test_shards_fill_evenly_and_growth_moves_rows_only_to_the_new_one(spark, tmp_path):
    rows = [(i, 1 + i % 97, 1) for i in range(5000)] + [(None, 5, 1)]
    df = spark.createDataFrame(rows, "id bigint, size bigint, shard int")
    path = str(tmp_path / "map")
    store_map(deal_slots(slot_sizes(df, "id", F.col("size")), 4), path)
    store_map(add_shard(load_map(spark, path), 4), path)
    placed = [assign_shards(df, load_map(spark, path, v), "id").toPandas() for v in (1, 2)]
    for table, shards in zip(placed, (4, 5), strict=True):
        sizes = table.groupby("shard")["size"].sum()
        assert len(table) == len(rows) and len(sizes) == shards
        assert sizes.max() - sizes.min() < 0.02 * sizes.mean()
        assert all(sorted(g.position) == list(range(len(g))) for _, g in table.groupby("shard"))
    before, after = (t.set_index("id").shard for t in placed)
    moved = before[before != after.reindex(before.index)]
    assert len(moved) and set(after.reindex(moved.index)) == {4}
    assert deal_slots(slot_sizes(df.limit(0), "id", F.col("size")), 4).count() == 0
