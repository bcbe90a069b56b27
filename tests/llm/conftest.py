import os

import pytest
from tokenizers import Tokenizer

from salesmart.llm import tiles
from salesmart.llm.corpus import TOKENIZER_FILE, load_default_encoder


@pytest.fixture(scope="session")
def encoder():
    return load_default_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """Encode a text directly with the tokenizers library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def tile_tallies(monkeypatch):
    """Record, for each join in the test, how many link-count rows came from pairwise comparison rather than a clique."""
    counts, original_compare = [], tiles._compare

    def compare_spy(*args):
        link_counts_df = original_compare(*args)
        counts.append(link_counts_df.count())
        return link_counts_df

    monkeypatch.setattr(tiles, "_compare", compare_spy)
    return counts
