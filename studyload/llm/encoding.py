"""Token ids of documents, and documents from token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyload.llm.bpe import encoder
from studyload.llm.texts import map_rows


def encode_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row (id, ids array<int>, decoded string) per document, whole texts.

    ``decoded`` is what the ids read back as. A null or empty text has no ids
    and decodes to an empty string. Repeated rows and null document ids give a
    row each; other columns are left out.
    """
    def start():
        words = encoder(tokenizer)

        def encode(number, text):
            ids = words.encode(text)
            yield number, ids, words.decode(ids).decode("utf-8")
        return encode

    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return map_rows(rows, f"`{id_column}` long, ids array<int>, decoded string", start)
