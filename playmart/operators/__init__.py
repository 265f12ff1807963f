"""Relational building blocks that need more than one Spark call.

``match`` joins with skewed keys split across tasks; ``pick`` chooses one row
per group without a window over the whole group; ``sequence`` relates each
event to its neighbour without sorting a whole user's history in one task.
"""
