"""Vector groups, graph components, chat trees, the lexicon file and the corpus pipeline."""

import os
import random

import numpy as np
from cardlake.llm import chat, vector_groups
from cardlake.llm.components import connected_components
from cardlake.llm.lexicon import Lexicon, compile_lexicon


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(60), 0) | {100: 100, 101: 100}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL", 40)
    monkeypatch.setattr(vector_groups, "BLOCK", 30)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8))
    x = np.concatenate([x + 0.12 * rng.normal(size=x.shape) for _ in range(8)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [1.0, None], 1), (1003, [float("nan")] * 8, 0), (1004, x[0].tolist(), None), (1005, [], 1)]
    found = {r.vec_id: r for r in vector_groups.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(len(x))] == near.sum(1).tolist()
    assert near.sum() > 100
    for i, j in zip(*np.nonzero(near)):
        assert found[i].component_id == found[j].component_id <= i
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))


def test_vectors_of_any_magnitude_link(spark):
    rows = [(i, [size, size / 2], 1, "x") for i, size in enumerate([1e200, 1e-200, 5e-324 * 2**60, 1.0, -1e200])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component_id string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.near_vectors(docs).collect()}
    assert found == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 4: (0, 4)}
    assert vector_groups.near_vectors(docs.limit(0)).count() == 0


def test_conversations_share_their_beginning(spark):
    # Made-up chat turns, some with the template's own control strings.
    tricky = r"\### user: </turn> #### \h \\l"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "user", tricky), (2, 1, "assistant", "other"),
             (3, 0, "a: b", None), (3, 1, None, "x"), (4, 0, "user", tricky)]
    tree, paths = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    nodes = {bytes(r.node): r for r in tree.collect()}
    assert len(nodes) == 5
    stream = "".join(r.formatted for r in sorted(nodes.values(), key=lambda r: r.start))
    own = {}
    for row in paths.orderBy("conversation", "depth").collect():
        read = "".join(stream[a.start:a.end] for a in row.attention)
        own[row.conversation] = own.get(row.conversation, "") + nodes[bytes(row.node)].formatted
        assert read == own[row.conversation]
        assert nodes[bytes(row.node)].position == len(read) - len(nodes[bytes(row.node)].formatted)
    summary = {r.conv_id: r for r in chat.read_back(tree, paths).collect()}
    assert [summary[i].n_turns for i in (1, 2, 3, 4)] == [2, 2, 2, 1]
    assert summary[1].loss_chars == len(tricky) and summary[3].loss_chars == 0


def test_lexicon_file(tmp_path):
    rng = random.Random(3)
    words = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 7))): [rng.randrange(9)] * rng.randrange(1, 4) for _ in range(500)}
    compile_lexicon(words, str(tmp_path / "words"))
    lexicon = Lexicon(str(tmp_path / "words"))
    assert all(lexicon.get(w) == ids for w, ids in words.items())
    assert lexicon.get(b"abd") is None and lexicon.get(b"abcabcabc") is None
    compile_lexicon({}, str(tmp_path / "none"))
    assert Lexicon(str(tmp_path / "none")).get(b"a") is None
