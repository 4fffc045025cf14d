"""The corpus pipeline over odd rows, with columns named like those of its stages."""

import os
import tempfile

import corpus_pipeline
from pyspark.sql import functions as F

from .helpers import documents, odd_rows

NAMES = ["toxicity", "personal_data", "size", "source_size", "target", "repeats", "fingerprint", "component_id"]


def stored(table, labels) -> str:
    folder = os.path.join(tempfile.mkdtemp(prefix="starledger-pipeline-"), "tables")
    table.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_all_columns(spark):
    table = documents(spark, odd_rows() + [(900, "mail me: a.b@c.de", "en", "s1", 17)]).withColumns({name: F.lit(name) for name in NAMES})
    labels = table.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    folder, rows = stored(table, labels), table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder).checkpoint()
        assert rows.schema.names == table.columns, name
        assert rows.where(" and ".join(f"`{c}` = '{c}'" for c in NAMES)).count() == rows.count() > 0, name
        if name == "personal data":
            assert rows.where("doc_id = 900 and text = 'mail me: [EMAIL]' and n_chars = 16").count() == 1
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()


def test_an_empty_corpus(spark):
    none = documents(spark, [])
    assert corpus_pipeline.run(spark, stored(none, none.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))).count() == 0
