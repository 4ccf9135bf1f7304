"""Lookup URLs and JSON attributes against brute-force Python versions."""

import datetime as dt
import json
import urllib.parse

from reconcilia.jobs import orders


def _pairs_hook(pairs):
    return pairs


def _members(body):
    """Top-level members of a body that is a complete JSON object, else None."""
    try:
        parsed = json.loads(body, object_pairs_hook=_pairs_hook)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, list) or (parsed and not isinstance(parsed[0], tuple)):
        return None
    return parsed


def _as_value(v):
    if v is None:
        return None
    if isinstance(v, str):
        return ("s", v)
    if isinstance(v, bool):
        return ("s", "true" if v else "false")
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("j", json.dumps(_plain(v), sort_keys=True))


def _plain(v):
    if isinstance(v, list) and v and all(isinstance(x, tuple) for x in v):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _spark_value(text, expected_kind):
    if text is None:
        return None
    if expected_kind == "n":
        return ("n", float(text))
    if expected_kind == "j":
        return ("j", json.dumps(_plain(json.loads(text, object_pairs_hook=_pairs_hook)), sort_keys=True))
    return ("s", text)


def test_json_attributes_match_python_decoder(spark, sf001):
    latest = {r.url: r.body for r in orders.latest_fruit_responses(spark, sf001).collect()}
    expected = []
    for url, body in latest.items():
        members = _members(body)
        if members is None:
            expected.append((url, None, None))
        else:
            expected.extend((url, k, _as_value(v)) for k, v in members)
    kinds = {(u, k): v[0] for u, k, v in expected if v is not None}
    got = [
        (r.url, r.attr_key, _spark_value(r.attr_value, kinds.get((r.url, r.attr_key), "s")))
        for r in orders.fruit_json_attributes(spark, sf001).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_enrich_picks_has_one_row_per_attribute(spark, sf001):
    from pyspark.sql import functions as F

    enriched = orders.enrich_picks(spark, sf001)
    attrs = orders.fruit_json_attributes(spark, sf001)
    per_url = attrs.groupBy("url").count()
    picks_per_url = enriched.groupBy("order_id", "pick_pos", "url").count()
    joined = picks_per_url.join(per_url.withColumnRenamed("count", "n_attr"), "url", "left")
    bad = joined.where(F.col("count") != F.coalesce(F.col("n_attr"), F.lit(1)))
    assert bad.count() == 0
    written = orders.build_smoothie_orders(spark, sf001).select("order_id")
    n_picks = (
        spark.read.parquet(f"{sf001}/smoothie_picks.parquet")
        .dropDuplicates(["order_id", "pick_pos"])
        .join(written, "order_id", "left_semi")
        .count()
    )
    assert picks_per_url.count() == n_picks
