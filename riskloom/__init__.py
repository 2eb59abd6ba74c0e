"""riskloom: credit-risk analytics on Spark.

Profiles and cleans loan applications, rolls credit and payment histories up to
applicant-level features, trains and evaluates default models with Spark ML,
explains them with distributed Shapley values, and turns batches or streams of
loan requests into lending decisions with reason codes.
"""

__version__ = "0.1.0"
