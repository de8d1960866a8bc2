"""Manufacturing cost analytics on Spark.

Loads monthly production, material, overhead and budget data; allocates indirect
cost and budgets to products by production hours; builds the budget-variance mart;
answers catalog-metric questions; resolves names and periods in bulk; prepares
monthly report figures and alerts; and audits quoted report figures against the data.
Every operator is a DataFrame transformation or a Spark read or write.
"""

__all__ = ["catalog", "session"]
