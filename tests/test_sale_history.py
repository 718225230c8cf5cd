"""Versions of sales against plain Python, whatever the batches, order of arrival and restarts."""

import random

import brute_force as B
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kennel.sources.streams import read_message_stream
from kennel.streaming import jobs, sale_history
from kennel.streaming.decode import DECODED_FIELDS


def _want(messages):
    versions, last = {}, {}
    for m in sorted(messages, key=lambda m: (m["msg_partition"], m["msg_offset"])):
        reason, now, sale = B.decode_message(m["msg_value"])
        if reason is not None:
            continue
        number, before = last.get(sale, (0, None))
        changed = [c for c in DECODED_FIELDS if before is None or now[c] != before[c]]
        if changed:
            number += 1
            versions[sale, number] = [m["msg_partition"], m["msg_offset"], 0, ",".join(changed) if before else None,
                                      B.us_date_of(B.trim(now["sale_date"])), *[now[c] for c in sale_history.SHOWN[1:]]]
        versions[sale, number][2] += 1
        last[sale] = number, now
    return {(*key, *v[:4], last[key[0]][0] == key[1], *v[4:]) for key, v in versions.items()}


def _same(got, want):
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_of_the_stored_topic(spark, request, folder):
    tables = request.getfixturevalue(folder)
    messages = B.load_messages(tables)
    want = _want(messages)
    assert any(v[1] > 1 for v in want)
    _same(jobs.stream_sale_versions(spark, tables), want)


class StopsOnce(sale_history.HistoryBatchWriter):
    """Fails at batch 3: after its rows are stored, before they count."""

    stopped = False

    def _store(self, messages, segment):
        if segment.endswith("/3-3") and not StopsOnce.stopped:
            StopsOnce.stopped = True
            messages.write.parquet(f"{segment}/rows")
            raise RuntimeError("simulated stop")
        super()._store(messages, segment)


def test_batches_order_restarts_and_merges_change_nothing(spark, sf0001, tmp_path):
    rng = random.Random(3)
    found = [m for m in B.load_messages(sf0001) if B.decode_message(m["msg_value"])[0] is None][:12]
    # Made up for the test: the same sale sent again, changed, changed back, and spread over the topic.
    texts = [found[0]["msg_value"], found[0]["msg_value"].replace('"saleQuantity"', '"saleQuantity" ')]
    other = B.decode_message(texts[0])[1]["store_name"]
    texts.append(texts[0].replace(other, other + "x"))
    messages = [{**found[0], "msg_partition": p, "msg_offset": o, "msg_value": rng.choice(texts)} for p in (7, 8) for o in range(40)]
    messages += [{**m, "msg_partition": 9} for m in found] + [{**found[1], "msg_partition": 9, "msg_offset": 10**6, "msg_value": "{"}]
    rng.shuffle(messages)
    source, target, checkpoint = tmp_path / "topic", str(tmp_path / "out"), str(tmp_path / "progress")
    source.mkdir()
    schema = pq.read_schema(f"{sf0001}/sale_messages.parquet")
    for k in range(7):
        pq.write_table(pa.Table.from_pylist(messages[k::7], schema), f"{source}/{k}.parquet")
    stream = lambda: read_message_stream(spark, str(source), max_files_per_trigger=1)
    with pytest.raises(Exception, match="simulated stop"):
        stream().writeStream.foreachBatch(StopsOnce(target, fan=2)).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start().awaitTermination()
    assert len(sale_history.segments(spark, target, fan=2)) == 2
    sale_history.start_sale_history(stream(), target, checkpoint, fan=2).awaitTermination()
    assert [s.rpartition("/")[2] for s in sale_history.segments(spark, target, fan=2)] == ["0-3", "4-5", "6-6"]
    stored = sale_history.stored_messages(spark, target, fan=2)
    want = _want(messages)
    assert max(v[1] for v in want) > 5
    for piece in (sale_history.PIECE_OFFSETS, 7, 1):
        _same(sale_history.sale_versions(stored, piece_offsets=piece), want)
