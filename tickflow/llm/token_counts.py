"""Count the tokens that a byte-level BPE tokenizer would make of each text, without making them.

Byte-pair merging starts from one symbol per byte and every merge takes one away, so a word's
count is its bytes less its merges.  Each distinct word of a block of texts is merged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.merges import merge_pairs, read_merges, single_bytes
from tickflow.llm.pretokens import blocks, split

#: Words whose counts a task remembers at once; it then starts over.
REMEMBERED_WORDS = 1_000_000


def token_count(text: Column, tokenizer_json: str) -> Column:
    """The number of tokens of ``text`` by a byte-level BPE tokenizer, given as its ``.json`` file's text.

    Special strings of the tokenizer inside a text count one token each; none is added at the ends.
    A null or empty text has 0 tokens.  Texts are counted whole, whatever their length.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges, specials = read_merges(tokenizer_json)
        known: dict[int, int] = {}
        for batch in batches:
            texts, owner = [], []
            totals = np.zeros(len(batch), np.int64)
            for i, text in enumerate(batch.to_pylist()):
                parts = [text or ""]
                for special in specials:
                    parts = [piece for part in parts for piece in part.split(special)]
                totals[i] = len(parts) - 1
                texts += parts
                owner += [i] * len(parts)
            for start, end in blocks(map(len, texts)):
                block = split(texts[start:end])
                hashes, index, place = block.distinct()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                keys = hashes.tolist()
                new = [i for i, key in enumerate(keys) if key not in known]
                for i, word in zip(new, block.words(index[new]), strict=True):
                    known[keys[i]] = len(merge_pairs(single_bytes(word), lambda a, b: merges.get((a, b))))
                counts = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
                np.add.at(totals, np.array(owner[start:end], np.int64)[block.owner], counts[place])
            yield pa.array(totals)

    return count(text)
