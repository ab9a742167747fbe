import datetime as dt
import inspect

import pyarrow.parquet as pq

from patronage import cli
from patronage.sources.schemas import SCORING_CARDS
from tests.support import write_table


def test_job_writes_result_to_output_dir(spark, tmp_path):
    write_table(
        tmp_path,
        "train_cards",
        [{"card_id": "a", "first_active_month": "2017-06", "target": 0.0}],
    )
    (tmp_path / "scoring_cards.csv").write_text(
        ",".join(SCORING_CARDS.names) + "\nb,2018-01,,,\n"
    )
    cli.main(
        [
            "card_one_hot",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--as-of",
            "2018-06-01",
        ]
    )
    result = pq.read_table(tmp_path / "out/results/card_one_hot").sort_by("card_id")
    assert result["first_active_month_diff_from_today"].to_pylist() == [12, 5]
