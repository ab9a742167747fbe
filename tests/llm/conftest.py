import pytest
from tokenizers import Tokenizer

from patronage.llm.jobs import TOKENIZER
from patronage.llm.tokens import resolve_tokenizer_path
from tests.llm.samples import expected_texts_by_id, make_documents_df, edge_case_rows


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Corpus directory containing the edge-case documents."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, edge_case_rows()).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str]:
    return expected_texts_by_id(edge_case_rows())


@pytest.fixture(scope="session")
def odd_ids(odd_texts) -> dict[int, list[int]]:
    """Expected token IDs per document, from encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in odd_texts.items()
    }
