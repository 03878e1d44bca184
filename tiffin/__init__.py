"""tiffin: food-delivery order analytics on Apache Spark.

The package turns an order topic (JSON messages), a stored order history, an
ad-click topic and saved recommender factors into leaderboards, daypart
breakdowns, live windowed boards, recommendations and trained models.

Layout:
  functions/  column expressions (number and time parsing, dayparts, ratings)
  sources/    readers and writers for topics, history tables, JSON lines
  operators/  DataFrame -> DataFrame building blocks (rankings, dedup, sketches,
              ad clicks, recommendation scoring, ALS training)
  plans/      batch jobs that read a table folder and return a result
  streaming/  Structured Streaming services over the order and click topics
"""

__version__ = "0.1.0"
