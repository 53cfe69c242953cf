"""Ready-made jobs over a folder of tables.

Each job takes a session and the folder holding the tables (``gold_arrivals``,
``stations``, ``topic_messages``, ``bronze_files``, ``feed_responses``,
``layer_files``) and returns a DataFrame.  Jobs that write put their output in a
new folder below the session's checkpoint folder and return what they wrote,
read back.

Modules: ``dashboard`` (reports over gold and the station dimension), ``raw``
(reports over messages, payloads, responses and listings), ``stages`` (batch
stages that write), ``streams`` (streaming jobs run to completion) and
``cycle`` (the publish, land, curate and report cycle, as a loop or as chained
streams).
"""
