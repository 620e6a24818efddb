"""issuesift: repository-activity analytics and issue classification on Spark.

Reads hourly JSON event archives, flattens and profiles them, reports on
issues, repositories, contributors, releases, forks and commits, and sorts
issues into bugs, features and questions, first by keyword rules and then by
Naive Bayes, linear SVM and random-forest text classifiers.  Every job is a
Spark DataFrame plan; see README.md for the modules and how to run them.
"""

__version__ = "0.1.0"
