"""Pure-Python reference implementations of the corpus operators, and synthetic test texts."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from airtide.sources.tables import create_literal_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic test data: unusual whitespace, scripts, combining marks and special-token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's  they'll\tWE'VE \n\n 12,345.6 o'clock  ",
    "a\u00a0 b \u00a0c\u2003  d\u3000 \u0085 e\x1c f\x0b g\x00h",
    "ΟΔΟΣ İstanbul ǅ ß \u212a e\u0301 \u0301x 각 \u1100\u1161\u11a8",
    "日本語のテキスト、 emoji 👩\u200d👩\u200d👧 \U0001d4d0\ufffd",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endof text|>",
    "a" * 3001 + " " + "ab" * 700 + " " + "!" * 513,
]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_table(spark, rows, "doc_id long, text string").repartition(3)


def read_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def result(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows):
    return sorted(rows, key=repr)


def generate_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        tokens = words((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sort_rows((i, len(shingles[i]), roots[i], roots[i] == i) for i, _ in rows)


def remove_repeated_spans(rows, window_size):
    """Remove spans seen in earlier documents; return ``(doc_id, text, n_words, n_removed)``."""
    min_doc_id = defaultdict(lambda: float("inf"))
    for doc_id, text in rows:
        tokens = words(text)
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            min_doc_id[ngram] = min(min_doc_id[ngram], doc_id)
    deduped_rows = []
    for doc_id, text in rows:
        tokens = words(text)
        keep_mask = [True] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if min_doc_id[tuple(tokens[start : start + window_size])] < doc_id:
                keep_mask[start : start + window_size] = [False] * window_size
        retained = [token for token, keep in zip(tokens, keep_mask) if keep]
        deduped_rows.append(
            (doc_id, " ".join(retained), len(tokens), len(tokens) - len(retained))
        )
    return sort_rows(deduped_rows)


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, start=1):
        prev_costs, costs = costs, [row]
        for col, char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (char != pattern_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
