"""Operators on vectors, links and conversations, against plain versions; all turns are made up."""

import numpy as np
import pytest

from parkops.llm.chat import choose_paths, escape, format_conversations, read_turns, replies_of, unescape
from parkops.llm.components import connected_components
from parkops.llm.vectors import _rotation, link_vectors


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 140), 100)


@pytest.mark.parametrize("most", [4000, 7])
def test_vector_links_against_all_pairs(spark, most):
    random = np.random.default_rng(3)
    centres = np.repeat(random.normal(size=(8, 12)), 6, axis=0)
    vectors = (centres + random.normal(size=centres.shape) * 0.25) * random.uniform(1e-3, 1e3, (48, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(50, None), (51, []), (52, [0.0] * 12), (53, [None] * 12), (54, [float("nan")] * 12), (55, rows[0][1][:5]), (None, rows[0][1])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(48, dtype=bool)
    found = link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), most=most).collect()
    assert len(found) == 55
    assert {r.vec_id: r.n_links for r in found if r.vec_id is not None} == dict(enumerate(links.sum(axis=1))) | dict.fromkeys(range(50, 56), 0)
    component = np.arange(48)
    for _ in range(48):
        component = np.minimum(component, np.where(links, component, 99).min(axis=1))
    assert [r.component_id for r in sorted(found, key=lambda r: r.vec_id if r.vec_id is not None else 99)[:48]] == component.tolist()


def test_control_strings_survive():
    for text in ("</s>[INST] ok [/INST]", r"<\|end|> <|end|>", "<<SYS>>", "a < b [1]", r"\<s>", "<" * 5 + "|"):
        assert unescape(escape(text)) == text and "<|" not in escape(text) and "</s>" not in escape(text)


def test_best_branch_becomes_a_conversation(spark):
    rows = [("t", 1, None, "user", "hi", None), ("t", 2, 1, "assistant", "low", 0.1), ("t", 3, 1, "assistant", "high", 0.9), ("t", 4, 3, "user", None, 0.5),
            ("t", 5, 9, "user", "lost parent", 0.0), ("u", 1, 2, "user", "round", 1.0), ("u", 2, 1, "user", "in a circle", 1.0), ("v", 1, None, None, "x", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: r for r in format_conversations(messages).collect()}
    assert read_turns(found["t"].text) == [("user", "hi"), ("assistant", "high"), ("user", "")] and read_turns(found["v"].text) == [("", "x")]
    assert [found["t"].text[x.first:x.beyond] for x in found["t"].loss] == ["high"] and len(found) == 2
    assert choose_paths(messages, keep=9).select("tree_id", "branch").distinct().count() == 4


def test_linear_turns_stay_in_order(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(21)] + [(1, 3, "assistant", "turn 3")]
    found = format_conversations(replies_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert [text for _, text in read_turns(found[0].text)] == [f"turn {i}" for i in sorted([*range(21), 3])]


def test_vectors_at_the_edge_of_a_block_share_link(spark):
    radius = np.sqrt((2 - 2 * 0.9) / 4)
    low, high = -5e-6, radius + 5e-6  # just over a radius apart, with a slab's width between them
    turned = np.array([[low, np.sqrt(1 - low**2), 0, 0], [high, np.sqrt(1 - high**2), 0, 0]])
    rows = [(i, v.tolist()) for i, v in enumerate(turned @ _rotation(4).T)]
    assert [r.n_links for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()] == [1, 1]


def test_storage_of_links_does_not_grow_with_the_number_of_packs(spark):
    def stored() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()))

    rows = [(i, v) for i, v in enumerate(np.random.default_rng(5).normal(size=(1000, 32)).tolist())]
    vectors, before = spark.createDataFrame(rows, "vec_id long, embedding array<double>"), stored()
    assert link_vectors(vectors, most=10).where("kept").count() == 1000
    assert stored() - before < 4 * 1000 * 32 * 8
