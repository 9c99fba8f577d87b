"""Text encoder backed by a pretrained transformer in ONNX format. Requires the `neural` extra."""

from functools import partial

import numpy as np

from newsframe.vectors.encoders import MODEL_BATCH_SIZE, Model, ModelEncoder


def onnx_encoder(
    model_dir: str, window: int = 512, batch_size: int = MODEL_BATCH_SIZE
) -> ModelEncoder:
    """The encoder of `model.onnx` and `tokenizer.json` in a folder that every machine has.

    A text's vector is the mean of its tokens' final states. A text of more than `window` tokens
    goes through the model in several windows, so none of it is cut off.
    """
    load_model = partial(_load_model, model_dir, window, batch_size)
    return ModelEncoder(
        load_model, width=load_model()(["probe"]).shape[1], batch_size=batch_size
    )


def _load_model(model_dir: str, window: int, batch_size: int) -> Model:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

    def sum_hidden_states(windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_states = session.run(
            None, {arg.name: inputs[arg.name] for arg in session.get_inputs()}
        )[0]
        return np.einsum("wtd,wt->wd", hidden_states, mask.astype(np.float64))

    def embed_texts(texts: list[str]) -> np.ndarray:
        windows, offsets = [], []
        for text in texts:
            encoding = tokenizer.encode(text)
            offsets.append(len(windows))
            windows += [part.ids for part in (encoding, *encoding.overflowing)]
        batches = (
            windows[i : i + batch_size] for i in range(0, len(windows), batch_size)
        )
        return np.add.reduceat(
            np.concatenate([sum_hidden_states(batch) for batch in batches]), offsets
        )

    return embed_texts
