from tallyward.llm.__main__ import main
from tests.llm.samples import load_sample_texts
from tests.support import data_dir


def test_writes_report_to_new_directory(spark, tmp_path):
    output = f"{tmp_path}/counts"
    main(
        ["document_token_counts", "--data", data_dir("sf0.001"), "--output", output],
        spark,
    )
    assert spark.read.parquet(output).count() == len(load_sample_texts("sf0.001"))
