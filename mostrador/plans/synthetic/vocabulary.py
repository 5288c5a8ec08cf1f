"""Word lists and generators for synthetic data. All brands, people and addresses are fictional."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.draws import DeterministicRandom
from mostrador.functions.text import fill
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.ranking import with_global_row_number
from mostrador.sources.shop import Shop

BRANDS = (
    "Alcor",
    "Brisana",
    "Cobalta",
    "Duero",
    "Estela",
    "Faral",
    "Guadix",
    "Hontana",
    "Irati",
    "Jarama",
)
EDITIONS = (
    "Aire",
    "Base",
    "Compacto",
    "Estudio",
    "Gaming",
    "Hogar",
    "Oficina",
    "Viaje",
)
USE_CASES = (
    "el trabajo diario",
    "viajes largos",
    "estudiar en casa",
    "sesiones de juego",
    "equipos pequeños",
)

# Nouns used in product names for each standard category. Other categories fall back to the category name.
PRODUCT_NOUNS = {
    "Laptops": ("Laptop", "Portátil", "Convertible"),
    "Periféricos": ("Ratón", "Teclado", "Webcam", "Alfombrilla"),
    "Monitores": ("Monitor", "Panel"),
    "Almacenamiento": ("Unidad SSD", "Disco HDD", "Memoria"),
    "Redes": ("Router", "Repetidor", "Switch", "Cable"),
    "Audio": ("Auriculares", "Bocina", "Micrófono"),
    "Impresión": ("Impresora", "Tóner", "Cartucho"),
    "Componentes": (
        "Tarjeta GPU",
        "Procesador CPU",
        "Memoria RAM",
        "Placa",
        "Ventilador",
    ),
}

GIVEN_NAMES = (
    "Abril",
    "Bruno",
    "Celia",
    "Dante",
    "Elena",
    "Fabio",
    "Gala",
    "Hugo",
    "Inés",
    "Julián",
    "Lola",
    "Mateo",
)
FAMILY_NAMES = (
    "Arce",
    "Bravo",
    "Cano",
    "Durán",
    "Escobar",
    "Fuentes",
    "Gallardo",
    "Ibáñez",
    "Lozano",
    "Nieto",
)
STREETS = (
    "Calle del Olmo",
    "Avenida del Faro",
    "Paseo de la Ribera",
    "Camino Real",
    "Plaza del Reloj",
)
CITIES = (
    "Altamar",
    "Bellavista",
    "Campo Verde",
    "Las Lomas",
    "Puerto Claro",
    "Río Seco",
    "Villa Nueva",
)


def generate_ids(shop: Shop, count: int, id_column: str) -> DataFrame:
    """Generate IDs from 1 to ``count``, with at most a few million rows per partition."""
    num_partitions = max(shop.spark.sparkContext.defaultParallelism, count // 2_000_000)
    return shop.spark.range(1, count + 1, numPartitions=num_partitions).toDF(id_column)


def get_categories(shop: Shop) -> DataFrame:
    if shop.get("categorias").isEmpty():
        raise ValueError(
            f"A synthetic shop starts from a category list, but {shop.folder.uri} has no categories."
        )
    return shop["categorias"]


def join_random_row(
    df: DataFrame, choices_df: DataFrame, rng: DeterministicRandom
) -> DataFrame:
    """Inner join each row of ``df`` to a random row of ``choices_df``, whose first column must be its ID."""
    id_column = choices_df.columns[0]
    indexed_df = with_global_row_number(choices_df, [id_column], "position", after=-1)
    assigned_df = df.withColumn(
        "position", rng.below(id_column, max(1, indexed_df.count()))
    )
    return skew_join(
        assigned_df, broadcast_if_small(indexed_df), "position", "inner"
    ).drop("position")


def generate_products(
    ids_df: DataFrame, categories_df: DataFrame, seed: int
) -> DataFrame:
    """Generate one product per ID, with a uniformly sampled category and a matching name and description."""
    category_name = F.col("nombre")
    noun_cases = (
        F.when(category_name == category, F.lit(list(nouns)))
        for category, nouns in PRODUCT_NOUNS.items()
    )
    categories_df = categories_df.select(
        "categoria_id",
        category_name.alias("categoria_nombre"),
        F.coalesce(*noun_cases, F.array(category_name)).alias("nouns"),
    )
    rng = DeterministicRandom(seed, "producto_id")
    brand = rng.pick("brand", BRANDS)
    noun = rng.pick("noun", F.col("nouns"))
    return join_random_row(ids_df, categories_df, rng).select(
        "producto_id",
        fill(
            "{} {} {} M-{}", brand, noun, rng.pick("edition", EDITIONS), "producto_id"
        ).alias("nombre"),
        fill("{} de {}, para {}.", noun, brand, rng.pick("use", USE_CASES)).alias(
            "descripcion"
        ),
        "categoria_id",
        "categoria_nombre",
    )


def generate_customer_columns(customer_id: Column, seed: int) -> dict[str, Column]:
    """Return contact and address column expressions derived from the customer ID and seed."""
    rng = DeterministicRandom(seed, customer_id)
    return {
        "nombre": fill(
            "{} {}",
            rng.pick("given name", GIVEN_NAMES),
            rng.pick("family name", FAMILY_NAMES),
        ),
        "email": fill("cliente{}@example.com", customer_id),
        "telefono": fill("555-{}", rng.between("phone", 1_000_000, 9_999_999)),
        "calle": fill(
            "{} {}", rng.pick("street", STREETS), rng.between("house", 1, 999)
        ),
        "ciudad": rng.pick("city", CITIES),
        "codigo_postal": rng.between("postcode", 10_000, 99_999).cast("string"),
    }
