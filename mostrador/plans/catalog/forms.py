"""Catalogue product templates: the spec keys of each product type and the synthetic values to sample for them."""

from __future__ import annotations

from typing import NamedTuple


class MultiChoiceSpec(NamedTuple):
    """An array-valued spec containing two or more of ``choices``."""

    choices: tuple[str, ...]


class DoubledSpec(NamedTuple):
    """A spec whose value is always twice that of the spec named by ``key``."""

    key: str


class ProductTemplate(NamedTuple):
    """The spec template for a product type. Matches product names that contain ``name`` or any of ``keywords``."""

    name: str
    specs: dict[str, tuple | range | MultiChoiceSpec | DoubledSpec]
    keywords: tuple[str, ...] = ()


_BOOLEAN_CHOICES = (True, False)
_VIDEO_PORTS = MultiChoiceSpec(("HDMI", "DisplayPort", "USB-C", "DVI"))
_LINK_SPEEDS = ("1G", "2.5G", "5G", "10G")
_SOCKETS = ("S-1200", "S-1718", "S-1851")

# Templates per category, in matching order. The last one in each category is the fallback.
PRODUCT_TEMPLATES = {
    "Laptops": (
        ProductTemplate(
            "laptop",
            dict(
                ram_gb=(8, 12, 16, 24, 32, 48),
                cpu=("Alba 3", "Alba 7", "Cierzo 500", "Cierzo 900"),
                storage_gb=(250, 500, 1000, 2000),
                screen_inch=(12.5, 13.6, 14.2, 15.3, 16.1),
                os=("Windows", "Linux", "Sin sistema"),
                battery_hours=range(5, 21),
                weight_kg=(0.9, 1.2, 1.5, 1.9, 2.4),
            ),
        ),
    ),
    "Monitores": (
        ProductTemplate(
            "monitor",
            dict(
                resolution=("1920x1080", "1920x1200", "3440x1440", "3840x2160"),
                panel_type=("IPS", "VA", "OLED", "Mini-LED"),
                refresh_hz=(60, 100, 120, 180, 360),
                size_inch=range(22, 44),
                ports=_VIDEO_PORTS,
                hdr=_BOOLEAN_CHOICES,
            ),
        ),
    ),
    "Periféricos": (
        ProductTemplate(
            "mouse",
            dict(
                dpi=(1000, 2400, 8000, 20000),
                wireless=_BOOLEAN_CHOICES,
                sensor_type=("Óptico", "Láser"),
                buttons=range(2, 10),
                rgb=_BOOLEAN_CHOICES,
            ),
            keywords=("ratón",),
        ),
        ProductTemplate(
            "teclado",
            dict(
                switch_type=("Lineal", "Táctil", "Sonoro", "Membrana"),
                actuation_g=range(30, 71),
                layout=("Completo", "Sin numérico", "Compacto"),
                wireless=_BOOLEAN_CHOICES,
                rgb=_BOOLEAN_CHOICES,
            ),
            keywords=("keyboard",),
        ),
        ProductTemplate(
            "webcam",
            dict(
                resolution=("1280x720", "1920x1080", "3840x2160"),
                fps=(24, 30, 60, 90),
                autofocus=_BOOLEAN_CHOICES,
                mic=_BOOLEAN_CHOICES,
            ),
        ),
        ProductTemplate(
            "accesorio", dict(tipo=("Accesorio",), wireless=_BOOLEAN_CHOICES)
        ),
    ),
    "Almacenamiento": (
        ProductTemplate(
            "ssd",
            dict(
                tipo=("SSD",),
                capacity_gb=(240, 480, 960, 1920),
                interface=("SATA", "M.2"),
                read_mbps=range(2000, 9001),
                write_mbps=range(350, 2001),
            ),
        ),
        ProductTemplate(
            "hdd",
            dict(
                tipo=("HDD",),
                capacity_gb=(1000, 3000, 6000, 12000),
                rpm=(5400, 5900, 7200),
                interface=("SATA", "SAS"),
            ),
        ),
        ProductTemplate(
            "flash",
            dict(
                tipo=("Flash",),
                capacity_gb=(16, 64, 256, 1024),
                interface=("USB-A", "USB-C", "microSD"),
            ),
        ),
    ),
    "Redes": (
        ProductTemplate(
            "router",
            dict(
                wifi_standard=("802.11ac", "802.11ax", "802.11be"),
                max_mbps=(750, 1800, 5400, 9300),
                ports=range(1, 7),
                bands=("2.4 GHz", "2.4 y 5 GHz"),
            ),
            keywords=("access", "repetidor"),
        ),
        ProductTemplate(
            "switch",
            dict(
                ports=(4, 8, 12, 28, 52),
                speed=_LINK_SPEEDS,
                managed=_BOOLEAN_CHOICES,
                poe=_BOOLEAN_CHOICES,
            ),
        ),
        ProductTemplate("cable", dict(speed=_LINK_SPEEDS, length_m=range(1, 31))),
    ),
    "Audio": (
        ProductTemplate(
            "auricular",
            dict(
                tipo=("Auriculares",),
                wireless=_BOOLEAN_CHOICES,
                noise_cancel=_BOOLEAN_CHOICES,
                freq_hz=("20-20000", "12-28000", "5-35000"),
                mic=_BOOLEAN_CHOICES,
            ),
            keywords=("headphone",),
        ),
        ProductTemplate(
            "bocina",
            dict(
                tipo=("Bocina",),
                watts=(5, 15, 60, 120, 300),
                bluetooth=_BOOLEAN_CHOICES,
                channels=("1.0", "2.0", "3.1", "5.1"),
            ),
            keywords=("soundbar", "speaker"),
        ),
        ProductTemplate(
            "microfono",
            dict(
                tipo=("Micrófono",),
                pattern=("Cardioide", "Supercardioide", "Estéreo"),
                connection=("USB-C", "XLR", "Jack"),
                sample_hz=(48000, 96000, 192000),
            ),
        ),
    ),
    "Impresión": (
        ProductTemplate(
            "toner",
            dict(
                tipo=("Consumible",),
                color=("Negro", "Tricolor"),
                pages=range(200, 12001),
            ),
            keywords=("tóner", "cartucho"),
        ),
        ProductTemplate(
            "impresora",
            dict(
                tipo=("Inyección", "Láser", "Térmica"),
                pages_per_min=range(8, 51),
                color_print=_BOOLEAN_CHOICES,
                duplex=_BOOLEAN_CHOICES,
                wifi=_BOOLEAN_CHOICES,
                scan=_BOOLEAN_CHOICES,
            ),
        ),
    ),
    "Componentes": (
        ProductTemplate(
            "gpu",
            dict(
                tipo=("GPU",),
                vram_gb=(6, 8, 10, 16, 20),
                tdp_watts=range(70, 421),
                connector=("PCIe x8", "PCIe x16"),
                outputs=_VIDEO_PORTS,
            ),
        ),
        ProductTemplate(
            "cpu",
            dict(
                tipo=("CPU",),
                cores=(2, 4, 8, 10, 14, 20),
                threads=DoubledSpec("cores"),
                base_ghz=(2.1, 2.9, 3.4, 3.8),
                boost_ghz=(4.2, 4.9, 5.4),
                socket=_SOCKETS,
                tdp_watts=range(28, 171),
            ),
        ),
        ProductTemplate(
            "ram",
            dict(
                tipo=("RAM",),
                capacity_gb=(8, 16, 24, 48),
                speed_mhz=(2666, 4000, 5200, 6400),
                type=("DIMM", "SO-DIMM"),
                modules=(1, 2, 4),
            ),
        ),
        ProductTemplate(
            "placa",
            dict(
                tipo=("Placa base",),
                socket=_SOCKETS,
                chipset=("C-10", "C-30", "C-70"),
                form=("Grande", "Mediana", "Mini"),
                ram_slots=(2, 4, 8),
            ),
        ),
        ProductTemplate("componente", dict(tipo=("Componente",))),
    ),
}
