import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import collect_by_id, generate_prose, stored


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    benchmark_text = stored(medium_dir, "benchmark")[0]["text"]
    story = generate_prose(300, "story")
    # The insults and the password are synthetic test data.
    injected_texts = {
        -6: f"{story} You stupid idiot, worthless scum, pathetic loser, disgusting trash, moron and clown.",
        -5: story,
        -4: story.replace(" ", " one ", 1),
        -3: f"{generate_prose(200, 'before')} {benchmark_text} {generate_prose(200, 'after')}",
        -2: f"{generate_prose(50, 'login')} password = hunter2hunter2",
        -1: generate_prose(400, "clean"),
    }
    sample_table = pq.read_table(f"{medium_dir}/documents.parquet")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()],
        sample_table.schema,
    )
    pq.write_table(
        pa.concat_tables([sample_table, injected_table]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{medium_dir}/{name}.parquet", tmp_path / f"{name}.parquet")

    result = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    assert sorted(doc_id for doc_id in result if doc_id < 0) == [-5, -3, -2, -1]
    assert benchmark_text[:40] not in result[-3].text and result[-3].text.endswith(
        generate_prose(200, "after")
    )
    assert (
        result[-2].text.endswith("password = [SECRET]")
        and result[-1].text == injected_texts[-1]
    )
    for row in result.values():
        assert (
            row.round_trips
            and row.n_chars == len(row.text)
            and row.n_tokens == len(row.ids)
        )
    assert len(result) > 0.7 * len(sample_table)
    assert {stage_dir.name for stage_dir in (tmp_path / "out").iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
