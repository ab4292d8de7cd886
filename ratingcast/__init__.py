"""ratingcast: collaborative-filtering rating prediction and evaluation on Spark.

Given known (user, movie, rating) rows and the pairs to predict, the library holds the
requested pairs out, predicts them with Pearson-weighted user neighbours or with ALS
matrix factorisation, falls back to user means, and scores predictions with RMSE and an
absolute-error histogram. Every step is a DataFrame operator; the caller owns the
SparkSession.
"""

__version__ = "0.1.0"
