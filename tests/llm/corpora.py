"""Small test corpora. All text is synthetic, including the low-quality samples."""

from __future__ import annotations

import random

from rallylake.sources.scratch import create_literal_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that with".split()
_FRAGMENTS = [
    *"ab Z'09.é€😀ßİΣ中\0",
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\u0301",
        "—",
    ),
    *("'s", "'ll", " the", "<|endoftext|>", "<|startoftext|>", "<|endof"),
]

# Column names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "id",
    "row",
    "count",
    "kept",
    "size",
    "node",
    "lines",
    "number",
    "weight",
    "removed",
    "content",
)


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def words(rng: random.Random, count: int) -> list[str]:
    return [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else random_word(rng)
        for _ in range(count)
    ]


def prose(rng: random.Random, lines: int = 4, length: int = 30) -> str:
    return "\n".join(
        " ".join(words(rng, length)).capitalize() + "." for _ in range(lines)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_word(rng)
    return " ".join(tokens)


def junk(rng: random.Random) -> str:
    sample_words = words(rng, 60)
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$", "***"]) for word in sample_words),
            " ".join(word.upper() + "!!" for word in sample_words[:12] * 6),
            " | ".join(word for word in sample_words if len(word) > 4),
            " ".join(word for word in sample_words[:3] for _ in range(30)),
        ]
    )


def edge_case_texts() -> list[str]:
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    return [*random_texts, "", "ab" * 50_000, " " * 5_000, "word " * 100_000]


def documents(spark, rows, clashing: bool = False):
    """Create a (doc_id, text) DataFrame, optionally with columns that collide with the operators' intermediate ones."""
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)
    return (
        df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS))
        if clashing
        else df
    )


def connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
