"""jamlens: traffic-bottleneck analytics as Spark DataFrame jobs.

Raw vendor occurrences (one row per congestion event) are localized to the
road network's time zone, scored as minutes x queue miles, spread over the
24 local clock hours, filtered against human duplicate reviews and loaded
into a wide fact; date-by-hour count and impact summaries are rebuilt from
the fact. Every step is a plain ``DataFrame -> DataFrame`` function so steps
compose with ``DataFrame.transform`` and Catalyst plans the whole job.

Packages: ``functions`` (column expressions), ``operators`` (DataFrame
steps), ``sources`` and ``sinks`` (reading and writing), ``plans`` (jobs over
a data folder) and ``streaming`` (incremental jobs).
"""
