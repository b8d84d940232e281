"""Diversion classifiers on labelled feature rows (``features array<double>``).

Gaussian naive Bayes, L1 logistic regression, random forests and decision
trees are MLlib estimators.  The kernel SVMs approximate the RBF kernel with
random Fourier features and fit MLlib's linear SVM on them; the kNN
classifier is an exact blocked nearest-neighbour join.  Every fit runs as
Spark jobs; only model parameters and summary statistics reach the driver.
"""
