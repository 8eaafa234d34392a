import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tagtide.llm import queries
from tagtide.llm.segmentation import decode
from tests.llm.support import collect_sorted_by_id, create_text_df, prose

# Synthetic contact details and credentials.
CONTACT_TEXT = " Write to ann.lee@example.com from 192.0.2.1 today."
CONTACT_TEXT += " Use password=madeup123 or my://ann:open1@db now."
LONG_TEXT = prose(1, 30_000)
DOCUMENTS = [
    (1, LONG_TEXT),
    (2, LONG_TEXT + " More."),
    (3, prose(3)),
    (3, prose(3)),
    (4, None),
    (5, ""),
    (6, prose(6).upper()),
    (7, prose(7) + " " + prose(70, 12)),
    (8, prose(8) + CONTACT_TEXT),
    (None, prose(9)),
]


def write_dataset(spark, data_dir, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    conflicting_columns = dict.fromkeys(
        ("row", "n_hit", "pii_spans", "fingerprint", "n_words"), lit("mine")
    )
    create_text_df(spark, rows).withColumns(
        metadata_columns | conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_text_df(spark, [(1, prose(70, 12))], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return queries.read_table(spark, str(data_dir), "documents")


def test_stages_transform_documents_and_preserve_schema(spark, tmp_path):
    docs = input_df = write_dataset(spark, tmp_path, DOCUMENTS)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_df.schema
        doc_ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert doc_ids_by_stage == [
        [1, 2, 3, 3, 7, 8, None],
        [1, 3, 7, 8, None],
        *[[1, 3, 8, None]] * 2,
    ]
    rows = collect_sorted_by_id(docs)
    assert [row.text for row in rows if row.doc_id != 8] == [
        LONG_TEXT,
        prose(3),
        prose(9),
    ]
    assert "ann.lee" not in rows[2].text and "192.0.2.1" not in rows[2].text
    assert rows[2].text.endswith(" Use password=[SECRET] or my://ann:[SECRET]@db now.")
    assert all(row.n_chars == len(row.text) and row.pii_spans == "mine" for row in rows)

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = encoded_df.select(
        "doc_id", decode("ids", queries.load_piece_vocabulary()).alias("text")
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        row.text for row in rows for _ in range(2)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (1, "")]], ids=["empty", "blank"]
)
def test_stages_handle_empty_and_blank_input(spark, tmp_path, rows):
    docs = write_dataset(spark, tmp_path, rows)
    counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 3, 3, 3] if rows else [0] * 5)
