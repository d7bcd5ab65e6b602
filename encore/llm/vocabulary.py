"""Loader for the rank file of a public byte-level BPE vocabulary."""

import base64
import os

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a file with one base64 token and its rank per line.

    The file is read on the driver and the ranks are then broadcast. ``path`` defaults to the
    multilingual vocabulary in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no token"
        )
    return ranks
