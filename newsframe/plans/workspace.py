"""A dataset with scratch storage for the tables that a single query builds from it."""

from functools import cached_property

from newsframe.operators.trends import daily_entity_trends
from newsframe.scale.scratch import create_scratch_folder
from newsframe.sources.dataset import Dataset
from newsframe.sources.stores import article_table, trends_table, vector_collection
from newsframe.sources.table import Table
from newsframe.vectors.encoders import TokenEncoder
from newsframe.vectors.index import VectorIndex
from newsframe.vectors.search import Searcher


class Workspace(Dataset):
    """Provides a query's input data and working tables. Resources are created lazily."""

    def location(self, name: str) -> str:
        """Return the path for `name` in the workspace's scratch folder."""
        return f"{self._scratch}/{name}"

    @cached_property
    def articles(self) -> Table:
        """An article table initialized from the dataset's `fact_articles`."""
        table = article_table(self.spark, self.location("articles"))
        return table.adopt(self.path("fact_articles"))

    @cached_property
    def collection(self) -> Table:
        """A vector collection initialized from the dataset's `article_vectors`."""
        table = vector_collection(self.spark, self.location("collection"))
        return table.adopt(self.path("article_vectors"))

    @cached_property
    def index(self) -> VectorIndex:
        """A persisted index of the dataset's vector collection."""
        index = VectorIndex(self.spark, self.location("index"))
        index.add(self.read("article_vectors"))
        return index

    @cached_property
    def trends(self) -> Table:
        """An initially empty daily trends table."""
        return trends_table(self.spark, self.location("trends"))

    @cached_property
    def current_trends(self) -> Table:
        """The daily trends table, populated from the dataset's articles."""
        self.trends.replace(daily_entity_trends(self.read("fact_articles")))
        return self.trends

    @cached_property
    def encoder(self) -> TokenEncoder:
        """The encoder used to build the dataset's vector collection."""
        return TokenEncoder(self.read("token_vectors"))

    @cached_property
    def searcher(self) -> Searcher:
        """An exact nearest-neighbor searcher over the dataset's vector collection."""
        return Searcher(self.read("article_vectors"), self.encoder)

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark)
