"""Extract the main text of web pages with a recurrent block labeller.

A page is parsed into a sequence of text blocks. Each block is encoded as a sparse vector of its
tag path, hashed words and a few numeric context features. A bidirectional LSTM runs over the whole
sequence, so each label also depends on all preceding and following blocks (Leonhardt, Anand and
Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).

The bundled labeller was trained on the pages of ``page_layouts``::

    python -m ordermart.llm train-labeller DATA_FOLDER ordermart/llm/block_labeller.npz
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from importlib.resources import files
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ordermart.llm.lstm import BiLstm, SparseSequences
from ordermart.llm.page_blocks import NUM_BLOCK_FEATURES, Block, PageParser
from ordermart.llm.splitting import Terms, prefix_sums
from ordermart.llm.tasks import with_derived_columns

WORD_BUCKETS = 2048

# Added to a block's word count when normalizing, so that no single word outweighs the markup.
_PADDING_WORDS = 10
_PAGES_PER_BATCH = 32
# A tag path part gets an embedding only if it occurs in at least this fraction of training pages.
_MIN_NAME_FREQUENCY = 0.002


@dataclass(frozen=True)
class BlockLabeller:
    """Main-text classifier. Input columns are numeric features, word buckets, then ``path_parts``."""

    path_parts: tuple[str, ...]
    network: BiLstm

    @classmethod
    def load(cls, path: str | None = None) -> BlockLabeller:
        """Load a saved labeller, defaulting to the one bundled with the package."""
        source = Path(path) if path else files(__package__) / "block_labeller.npz"
        with source.open("rb") as stream, np.load(stream) as archive:
            arrays = dict(archive)
        path_parts = tuple(arrays.pop("path_parts").tolist())
        return cls(
            path_parts, BiLstm(**{k: v.astype(np.float32) for k, v in arrays.items()})
        )

    def save(self, path: str) -> None:
        fp16_arrays = {
            name: array.astype(np.float16) for name, array in vars(self.network).items()
        }
        np.savez_compressed(path, path_parts=self.path_parts, **fp16_arrays)

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        pages = [PageParser(html, self._known_names) for html in htmls]
        inputs = self.encode(pages)
        is_main = (self.network.probabilities(inputs) > 0.5).tolist()
        return [
            " ".join(block.text for block in compress(page.blocks, is_main[start:end]))
            for page, (start, end) in zip(pages, pairwise(inputs.sequence_bounds))
        ]

    def encode(self, pages: Sequence[PageParser]) -> SparseSequences:
        blocks = [block for page in pages for block in page.blocks]
        block_ids = np.arange(len(blocks))
        features = np.array(
            [row for page in pages for row in page.measures()], np.float32
        ).ravel()
        numeric_entries = (
            block_ids.repeat(NUM_BLOCK_FEATURES),
            np.tile(np.arange(NUM_BLOCK_FEATURES), len(blocks)),
            features,
        )

        terms = Terms(block.text for block in blocks)
        buckets = (terms.hashes() % WORD_BUCKETS).view(np.int64)
        keys, counts = np.unique(
            terms.rows * WORD_BUCKETS + buckets, return_counts=True
        )
        rows, buckets = np.divmod(keys, WORD_BUCKETS)
        word_entries = (
            rows,
            NUM_BLOCK_FEATURES + buckets,
            counts / (np.diff(terms.bounds)[rows] + _PADDING_WORDS),
        )

        path_vocab = self._path_columns
        paths = [
            [path_vocab[part] for part in _tag_path(b) if part in path_vocab]
            for b in blocks
        ]
        columns = np.fromiter(chain.from_iterable(paths), np.int64)
        path_entries = (
            block_ids.repeat(list(map(len, paths))),
            columns,
            np.ones(len(columns)),
        )

        rows, columns, values = map(
            np.concatenate, zip(numeric_entries, word_entries, path_entries)
        )
        order = np.argsort(rows, kind="stable")
        return SparseSequences(
            columns[order],
            values[order].astype(np.float32),
            prefix_sums(np.bincount(rows)),
            prefix_sums(np.array([len(page.blocks) for page in pages], np.int64)),
        )

    @cached_property
    def _path_columns(self) -> dict[str, int]:
        return {
            part: i
            for i, part in enumerate(
                self.path_parts, start=NUM_BLOCK_FEATURES + WORD_BUCKETS
            )
        }

    @cached_property
    def _known_names(self) -> frozenset[str]:
        return frozenset(self.path_parts)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, joined by single spaces.

    Character references are decoded and whitespace is collapsed. The text is empty if the page is
    null, empty or has no main text. Malformed HTML is parsed on a best-effort basis. All rows are
    preserved, no shuffle is needed, and any existing ``text`` column is replaced.
    """
    labeller_bc = pages.sparkSession.sparkContext.broadcast(
        labeller or BlockLabeller.load()
    )
    return with_derived_columns(
        pages,
        "html",
        lambda h: [labeller_bc.value.main_texts(h.to_pylist())],
        "text string",
    )


def train_labeller(
    labelled: DataFrame,
    max_pages: int = 10_000,
    width: int = 32,
    epochs: int = 5,
    seed: int = 0,
) -> BlockLabeller:
    """Train on at most ``max_pages`` pages whose ``html`` is annotated with ``LABEL_ATTRIBUTE``.

    Pages are sampled by a hash of their HTML. Text outside any annotated element is boilerplate.
    """
    sampled = (
        labelled.select("html").dropna().orderBy(xxhash64("html")).limit(max_pages)
    )
    pages = [page for row in sampled.collect() if (page := PageParser(row.html)).blocks]
    if not pages:
        raise ValueError("No page has any text to learn from")

    counts = Counter(
        part for page in pages for part in set().union(*map(_tag_path, page.blocks))
    )
    parts = tuple(
        sorted(
            part for part, n in counts.items() if n >= _MIN_NAME_FREQUENCY * len(pages)
        )
    )
    n_features = NUM_BLOCK_FEATURES + WORD_BUCKETS + len(parts)
    labeller = BlockLabeller(
        parts, BiLstm.untrained(n_features, width, np.random.default_rng(seed))
    )

    # Bucket pages by length so that each batch needs fewer time steps.
    pages.sort(key=lambda page: len(page.blocks) // 16)
    batches = []
    for start in range(0, len(pages), _PAGES_PER_BATCH):
        batch = pages[start : start + _PAGES_PER_BATCH]
        labels = [block.leaf.label for page in batch for block in page.blocks]
        batches.append((labeller.encode(batch), np.array(labels, np.float32)))
    labeller.network.fit(batches, epochs, seed)
    return labeller


def _tag_path(block: Block) -> tuple[str, ...]:
    container = block.holder
    return _path_parts(
        block.leaf.path, container.names, (container.parent or container).names
    )


@lru_cache(maxsize=4096)
def _path_parts(path: frozenset, own: frozenset, parent: frozenset) -> tuple[str, ...]:
    """Return all names on the path, plus prefixed names of the block's element and its parent."""
    return tuple(
        sorted([*path, *(f"own {n}" for n in own), *(f"parent {n}" for n in parent)])
    )
