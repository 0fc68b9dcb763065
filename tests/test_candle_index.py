import os
from pathlib import Path
from urllib.parse import unquote

import pytest

from candlemill.frames import create_local_df
from candlemill.sources import candle_index
from candlemill.sources.candle_index import index_candle_files, read_responses_in_scope
from candlemill.sources.scope import Scope
from candlemill.sources.tables import CANDLE_PAYLOADS, TOP_COIN_TRAINING, TRADE_LABELS
from candlemill.streaming.labels import stream_top_coin_training
from tests.samples import candle_response, key, random_walk, collect_sorted_rows


def make_response(coin: str, fetch_id: int) -> tuple:
    return candle_response(random_walk(coin, range(30)), fetch_id)


def list_landed_files(landed) -> list[Path]:
    return sorted(Path(landed.path, "candle_payloads.parquet").iterdir())


@pytest.mark.parametrize(
    "pushed_pairs", [candle_index.PUSHED_PAIRS, 0], ids=["few coins", "many coins"]
)
def test_prunes_files_that_cannot_contain_requested_pairs(
    spark, store, landed, monkeypatch, capsys, pushed_pairs
):
    def read_coin(coin: str) -> tuple[list[str], list[tuple]]:
        df = read_responses_in_scope(
            store, Scope.between(create_local_df(spark, [(coin,)], "symbol string"))
        )
        df.explain("formatted")
        file_names = sorted(
            unquote(path).rpartition("/")[2].removesuffix(".parquet")
            for path in df.inputFiles()
        )
        return file_names, collect_sorted_rows(
            df.filter(f"pair = '{coin}USDT'"), "fetch_id"
        )

    monkeypatch.setattr(candle_index, "PUSHED_PAIRS", pushed_pairs)
    for rows in (
        [make_response("A", 1)],
        [make_response("B", 2)],
        [make_response("A", 3), make_response("C", 4)],
        [],
    ):
        landed.add(CANDLE_PAYLOADS, rows)
    first_file, second_file, *_ = list_landed_files(landed)
    first_file.rename(first_file.with_name("0001 [odd] 100%.parquet"))
    assert [index_candle_files(store), index_candle_files(store)] == [4, 0]
    assert read_coin("A") == (["0001 [odd] 100%", "0003"], [(1,), (3,)])
    assert ("EqualTo(pair,AUSDT)" in capsys.readouterr().out) == bool(pushed_pairs)
    assert read_coin("UNKNOWN") == ([], [])

    landed.add(CANDLE_PAYLOADS, [make_response("A", 5)])
    landed.add(CANDLE_PAYLOADS, [make_response("A", 6)])
    list_landed_files(landed)[-1].replace(second_file)
    assert read_coin("A")[1] == [(1,), (3,), (5,), (6,)]
    assert index_candle_files(store) == 2


def test_single_label_batch_reads_only_files_for_its_coin(store, landed):
    for fetch_id, coin in enumerate("AB"):
        landed.add(CANDLE_PAYLOADS, [make_response(coin, fetch_id)])
    landed.add(TRADE_LABELS, [("A", key(5), 1, "2")])
    stream_top_coin_training(store).awaitTermination()

    # Deliberately corrupt coin A's file, preserving its size and mtime, so that any attempt to read it fails.
    corrupt_file = list_landed_files(landed)[0]
    original_stat = corrupt_file.stat()
    corrupt_file.write_bytes(bytes(original_stat.st_size))
    os.utime(corrupt_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    landed.add(TRADE_LABELS, [("B", key(7), 0, "2")])
    stream_top_coin_training(store).awaitTermination()
    assert collect_sorted_rows(store.read(TOP_COIN_TRAINING), "symbol", "date") == [
        ("A", key(5)),
        ("B", key(7)),
    ]
