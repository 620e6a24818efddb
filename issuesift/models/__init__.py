"""Text classifiers over bag-of-words features: Naive Bayes and random forest as
DataFrame aggregations, and linear SVM by dual ascent."""
