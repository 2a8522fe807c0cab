"""Main text of web pages by boosted trees over the nodes of their DOM.

Trees are trained on generated pages whose parts are known. On a real page they
give every node the probability that its text belongs to the article. Decoding
then picks the likeliest set of choices in which a node kept whole has no dropped
part and a node dropped whole has no kept one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from revload.llm.dom import TOKENS, Node, features, parse_page

#: What leaving a node undecided, and judging its parts one by one, costs.
SPLIT_COST = 0.5
PAGES_AT_ONCE = 64


def sample_page(rng: random.Random) -> str:
    """A made-up page; text of the article carries the mark ``\\u2020``."""
    word = lambda: "".join(rng.choice("aeiourstlnmdé") for _ in range(rng.randint(2, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(3, 22))).capitalize() + rng.choice(".....!?") + " "
    prose = lambda most=6: "".join(sentence() for _ in range(rng.randint(1, most)))
    link = lambda: f"<a href='/{word()}'>{word()} {word() if rng.random() < 0.5 else ''}</a>"
    name = lambda group: rng.choice(sorted(TOKENS[group])) + rng.choice(["", "", "-box", "_1", " " + word()])
    attribute = lambda group: f" {rng.choice(['class', 'id'])}='{name(group)}'"

    def boilerplate(group: int) -> str:
        if group == 1 or (group in (2, 3) and rng.random() < 0.4):
            inside = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
        elif group == 5:
            inside = "".join(f"<{t}><b>{word()}</b> {prose(4)}</{t}>" for t in [rng.choice(["p", "div", "li"])] for _ in range(rng.randint(1, 6)))
        elif group == 6:
            inside = f"<label>{word()}</label><input name=q> {prose(1)}"
        else:
            inside = rng.choice([prose(3), f"<p>{prose(3)}</p>", f"{link()} {prose(2)}", f"&copy; {word()} {prose(1)}"])
        tag = {1: "nav", 2: rng.choice(["header", "footer"]), 3: "aside", 6: "form"}.get(group)
        return f"<{tag}>{inside}</{tag}>" if tag and rng.random() < 0.5 else f"<div{attribute(group)}>{inside}</div>"

    def article() -> str:
        parts = [f"<h1>†{sentence()}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.12:
                tag, other = rng.choice(["span", "a", "small", "em"]), rng.choice([4, 4, 6, 3, 7])
                aside = f"<{tag}{attribute(other)}>{rng.choice([sentence(), word(), f'{word()} {word()}'])}</{tag}>"
                parts.append(f"<p>†{prose(3)}{aside}{rng.choice(['', f' †{prose(3)}'])}</p>")
            elif kind < 0.75:
                parts.append(f"<p>†{prose()}{link() if rng.random() < 0.2 else ''}" + rng.choice(["</p>", "</p>", ""]))
            elif kind < 0.83:
                parts.append(f"<h2>†{word()} {word()}</h2>")
            elif kind < 0.91:
                parts.append("<ul>" + "".join(f"<li>†{rng.choice([word(), prose(1)])}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            else:
                parts.append(rng.choice([f"<blockquote>†{prose(2)}</blockquote>", boilerplate(rng.choice([3, 4, 6]))]))
        tag = rng.choice(["article", "main", f"div{attribute(0)}", f"div{attribute(0)}", "div", f"div class='{word()}'"])
        return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>"

    page = [boilerplate(rng.choice([1, 1, 2, 4, 6, 7])) for _ in range(rng.randint(0, 4))] + [article()]
    page += [boilerplate(rng.choice([2, 2, 3, 4, 5, 5, 7])) for _ in range(rng.randint(0, 4))]
    for _ in range(rng.randint(0, 2)):
        page = [f"<div{rng.choice(['', f' class={word()}'])}>", *page, "</div>"]
    return f"<html><head><title>{word()}</title></head><body>{''.join(page)}</body></html>"


def labelled_nodes(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the nodes that lie wholly in or out of the article."""
    nodes = parse_page(page)
    marked = dict.fromkeys(map(id, nodes), 0)
    for node in reversed(nodes):
        if node.text and node.text.lstrip().startswith("†"):
            marked[id(node)] = 1
        elif not node.text:
            marked[id(node)] = sum(marked[id(child)] * child.blocks for child in node.children) / max(1, node.blocks)
    labels = np.array([marked[id(node)] for node in nodes])
    clear = np.isin(labels, (0.0, 1.0)) & np.array([node.chars > 0 for node in nodes])
    return features(nodes)[clear], labels[clear]


class Trees:
    """Boosted regression trees as arrays, to score many nodes at once."""

    def __init__(self, description: str, weights: list[float]) -> None:
        self.roots, self.weights, self.rows = [], weights, []
        lines = [line.strip() for line in description.split("\n") if re.match(r"\s*(If|Else|Predict)", line)]
        at = 0

        def read() -> int:
            """Reads one subtree, given as If, subtree, Else, subtree, or as Predict."""
            nonlocal at
            place, line = len(self.rows), lines[at]
            at += 1
            self.rows.append(None)
            if line.startswith("Predict"):
                self.rows[place] = (0, np.inf, place, place, float(line.split(":")[1]))
            else:
                feature, limit = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
                low = read()
                at += 1
                self.rows[place] = (int(feature), float(limit), low, read(), 0.0)
            return place

        while at < len(lines):
            self.roots.append(read())
        self.feature, self.limit, self.low, self.high, self.value = map(np.array, zip(*self.rows))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score, every = np.zeros(len(rows)), np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(rows), root)
            while (self.low[at] != at).any():
                at = np.where(rows[every, self.feature[at]] <= self.limit[at], self.low[at], self.high[at])
            score += weight * self.value[at]
        return 1 / (1 + np.exp(-2 * score))


def train(spark: SparkSession, pages: int = 400, trees: int = 16, depth: int = 5, seed: int = 9) -> Trees:
    """Boosted trees fitted to the nodes of ``pages`` generated pages."""
    rng = random.Random(seed)
    rows = [(float(y), Vectors.dense(x)) for _ in range(pages) for x, y in zip(*labelled_nodes(sample_page(rng)))]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(table)
    return Trees(model.toDebugString, list(model.treeWeights))


def choose(nodes: list[Node], probability: np.ndarray) -> list[str]:
    """Texts of the likeliest choice without contradictions between a node and its parts."""
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    keep, drop = dict(zip(map(id, nodes), np.log(p))), dict(zip(map(id, nodes), np.log(1 - p)))
    best = {}
    for node in reversed(nodes):  # parts before the whole
        key = id(node)
        if node.text is None:
            apart = sum(max(best[id(child)]) for child in node.children) - SPLIT_COST
            keep[key] += sum(keep[id(child)] for child in node.children)
            drop[key] += sum(drop[id(child)] for child in node.children)
        else:
            apart = -np.inf
        best[key] = (keep[key], drop[key], apart)
    texts, decided, block = [], {}, None
    for node in nodes:
        above = decided.get(id(node.parent), 2)
        decided[id(node)] = above if above < 2 else int(np.argmax(best[id(node)]))
        if node.text and decided[id(node)] == 0:
            if node.block == block:
                texts[-1] += node.text
            else:
                texts.append(node.text)
            block = node.block
    # Where a piece was dropped, the spaces on both sides of it meet.
    return [" ".join(text.split()) for text in texts]


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every page.

    Text blocks keep their order, a line each, with white space inside a block turned
    into single spaces and character references decoded. Null, empty and textless pages
    give an empty text. Repeated rows each give a row; other columns are left out.
    """
    known = pages.sparkSession.sparkContext.broadcast(trees)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(at, PAGES_AT_ONCE)
                parsed = [parse_page(html or "") for html in batch.column(2).to_pylist()]
                scores = known.value.probability(np.concatenate([features(nodes) for nodes in parsed]))
                parts = np.split(scores, np.cumsum([len(nodes) for nodes in parsed])[:-1])
                texts = ["\n".join(choose(nodes, part)) for nodes, part in zip(parsed, parts)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
