"""quaywise: classify and relate a container terminal's machines with Spark.

The library reads the terminal's measurement, machine and relation tables
and runs three kinds of jobs on them, all as distributed DataFrame plans:

* multinomial Naive Bayes classifiers that tell machines apart by the timers
  of their work cycles (``quaywise.operators.naive_bayes``),
* property-graph analysis of machines and people: degrees, relation counts
  and fixed-iteration PageRank (``quaywise.operators.graph``),
* a small feed-forward ReLU network trained by full-batch gradient descent
  and applied to new cases (``quaywise.operators.mlp``).

``quaywise.sources`` reads tables, ``quaywise.functions`` holds the column
expressions shared by the jobs, ``quaywise.plans`` holds the end-to-end
jobs over a folder of tables and ``quaywise.streaming`` the continuous ones.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
