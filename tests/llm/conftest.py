import os
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

from pricewright.llm.tokens import BYTE_BPE_FILE
from tests.llm import corpus


@pytest.fixture(scope="session")
def vocabulary_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(vocabulary_dir) -> Tokenizer:
    bpe_tokenizer = Tokenizer.from_file(str(vocabulary_dir / BYTE_BPE_FILE))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


@pytest.fixture(scope="session")
def sample_texts(larger_sample_dir) -> dict[int, str]:
    return (
        pd.read_parquet(f"{larger_sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.fixture(scope="session")
def sample_labels(larger_sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{larger_sample_dir}/labels.parquet")


@pytest.fixture(scope="session")
def awkward(spark):
    return corpus.create_documents_df(spark, corpus.EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.create_documents_df(spark, [])
