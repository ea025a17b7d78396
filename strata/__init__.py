"""strata: a Spark-native bronze/silver/gold warehouse for CRM and ERP extracts.

Raw extracts land as typed bronze tables, are cleaned into silver (deduplication,
code and key standardisation, date and amount repair, version histories) and are
published as gold customer and product dimensions and a sales fact with dense,
cluster-scalable surrogate keys.  Data-quality checks, profiles and analytic
reports run over every layer.  Everything is expressed with DataFrame operations
so Catalyst and Tungsten choose the physical plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
