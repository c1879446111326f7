import pytest

from tallyward.llm.repeat_store import StoredSuffixIndex
from tallyward.llm.repeats import ShardingConfig, remove_spans
from tallyward.sources.folder import Journal
from tests.llm import brute_force
from tests.llm.samples import make_documents, generate_near_duplicates

TEXTS = generate_near_duplicates(8, originals=4)


def test_incremental_jobs_match_single_run_after_failed_commit_and_redelivery(
    spark, tmp_path
):
    def open_index() -> StoredSuffixIndex:
        return StoredSuffixIndex(spark, str(tmp_path))

    def fail_commit(*_):
        raise InterruptedError

    first_batch, second_batch = (
        make_documents(spark, list(TEXTS.items())[start::2]) for start in range(2)
    )
    open_index().create(first_batch, 2, sharding=ShardingConfig(shard_suffixes=1000))
    open_index().add(first_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "add", fail_commit)
        open_index().add(
            make_documents(
                spark, {doc_id - 10**6: text for doc_id, text in TEXTS.items()}
            )
        )
    open_index().add(first_batch)
    assert open_index().add(second_batch).count() > 0

    deduplicated_rows = remove_spans(
        make_documents(spark, TEXTS), open_index().spans()
    ).collect()
    actual = {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_rows
    }
    assert actual == brute_force.without_repeats(TEXTS, 50)


def test_index_must_be_created_exactly_once_and_accepts_empty_input(spark, tmp_path):
    index = StoredSuffixIndex(spark, str(tmp_path))
    empty_df = make_documents(spark, {})
    with pytest.raises(FileNotFoundError):
        index.add(empty_df)
    index.create(empty_df, 1)
    with pytest.raises(FileExistsError):
        index.create(empty_df, 1)
    assert index.spans().count() == index.add(empty_df).count() == 0
