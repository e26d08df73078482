"""stammwerk: master-data extraction and assessment for ERP migrations, on Spark.

The library inventories a relational source, chooses the tables that belong to the
article master by name rules and foreign-key reachability, infers undeclared
relationships, copies a type-cleaned snapshot with manifests, and builds the article,
product-group, bill-of-materials, supplier and price reports from it. Every step is a
DataFrame transformation planned by Catalyst; nothing passes table rows through the
Spark driver.
"""

__version__ = "0.1.0"
