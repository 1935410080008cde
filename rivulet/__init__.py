"""rivulet: declarative bronze/silver/gold pipelines on Spark.

A product spec names a message topic, the DDL its JSON payloads are parsed
against, SQL rules that clean, enrich and filter the rows, and the keyed or
time-windowed aggregates to keep current.  The package turns such a spec into
DataFrame plans (batch backfills) and checkpointed Structured Streaming
queries (incremental refreshes) without product-specific code.  A second half
lands REST responses listed in an endpoint manifest and refines them the same
way.
"""

from rivulet.plans.product import ProductLocations, ProductPipeline
from rivulet.sources.topics import FileTopic, KafkaTopic, TextTopic
from rivulet.spec import ProductSpec, TimeWindow, find_spec, load_specs, specs_from_yaml

__all__ = ["FileTopic", "KafkaTopic", "ProductLocations", "ProductPipeline", "ProductSpec", "TextTopic",
           "TimeWindow", "find_spec", "load_specs", "specs_from_yaml"]
