"""Category prediction: held-out accuracy and labels drawn from training."""

from pyspark.sql import functions as F

from tillroll.plans.categories import held_out, predict_categories
from tillroll.plans.warehouse import Warehouse


def test_held_out_accuracy(spark, sf001):
    products = Warehouse(spark, sf001).products
    predicted = predict_categories(products, seed=42)
    assert predicted.count() == products.count()
    joined = predicted.join(products.select("product_code", "category"), "product_code")
    train_labels = {r.category for r in products.where(~held_out(42)).select("category").distinct().collect()}
    assert {r.predicted_category for r in predicted.select("predicted_category").distinct().collect()} <= train_labels
    test = joined.where(held_out(42))
    total = test.count()
    right = test.where(F.col("predicted_category") == F.col("category")).count()
    assert total > 0 and right / total >= 0.9
